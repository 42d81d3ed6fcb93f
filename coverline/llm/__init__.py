"""Text corpus preprocessing for language-model training.

Each module implements one DataFrame operator; ``queries`` applies them to a data directory.
Operators select their input columns first, so extra columns never collide with internal ones.
Nothing else in the library depends on this package.
"""

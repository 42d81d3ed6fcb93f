"""Idempotent jobs that merge landed data into a warehouse."""

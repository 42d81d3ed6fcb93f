-- A copy equals its source.
SELECT * FROM book_events

"""Continuous versions of the landing and reporting jobs on Structured Streaming.

No job drops late data: there is no watermark. Counts per date live in
Spark's streaming state (one row per date and group). The tare samples are
their own state: each batch merges its candidates into the window dates it
touches, idempotently. The check-scale agreement keeps totals per carcass in
blocks of ids, of which a batch rewrites those it touches, and makes them
current in one step that records the batch, so a replayed batch counts once.
"""

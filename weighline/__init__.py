"""Weighing-line reports on Spark.

The package turns the history of a slaughter line's weighing scales and its
carcass export records into the daily and half-hourly dashboard figures the
plant watches: how closely the two check scales agree, how each scale's
readings split over operating modes, a round-robin sample of recent hook
tares and how many exported carcasses lack a classification code.

Every report is a plain ``DataFrame -> DataFrame`` function built from
Spark's own operators; sources and sinks sit at the edges in
:mod:`weighline.sources`, repeated and continuous runs in
:mod:`weighline.plans` and :mod:`weighline.streaming`.
"""

from weighline.schemas import CARCASS_EXPORTS, LIVE_MATRIX_COUNTS, TARE_BOARD, WEIGHINGS

__all__ = ["CARCASS_EXPORTS", "LIVE_MATRIX_COUNTS", "TARE_BOARD", "WEIGHINGS"]

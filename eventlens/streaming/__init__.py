"""Structured Streaming versions of the analyses.

Built-in stateful operators (windowed aggregation, deduplication, the
stream-stream interval join) carry the windows and joins; keyed state
processors (:mod:`eventlens.streaming.processors`, run with
``applyInPandasWithState``) carry what needs event-time order: adjacent-pair
detection, followed-by matches with timeouts, payment deadlines, daily click
caps and match-once reconciliation.  :mod:`eventlens.streaming.replay` runs a
query over table files until its input is drained and every window closed.
"""

"""Reusable DataFrame operators the analyses are composed from.

- :mod:`windows`: tumbling and sliding event-time window counts.
- :mod:`topn`: top-n rows per group.
- :mod:`distinct`: exact, bitmap and approximate distinct counts, first sightings.
- :mod:`sequences`: adjacent pairs and followed-by matches within a time limit.
- :mod:`joins`: interval join, match-once reconciliation.
- :mod:`caps`: numbering events per key and day against a threshold.
- :mod:`quantiles`: exact nearest-rank quantiles.
- :mod:`sketches`: mergeable frequent-item summaries.
"""

"""eventlens: e-commerce and web event analytics on Apache Spark.

The library turns raw shop events (storefront clicks, access-log lines, marketing
events, ad clicks, sign-ins, order events and payment receipts) into the reports a
shop's data team runs every day: trending items and URLs over sliding windows,
page views, exact and bitmap-based unique visitors, channel and ad-click counts,
click-fraud capping, repeated sign-in failures, order-payment timeouts and
payment-to-receipt reconciliation.

Every analysis is a plain ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst plans it and the same code runs on a laptop or on a
large cluster. Streaming counterparts live in :mod:`eventlens.streaming`.
"""

__version__ = "0.1.0"

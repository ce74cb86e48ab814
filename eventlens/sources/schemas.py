"""Fixed schemas of the shop's input tables.

Columns are bound by name and type, never inferred, so a scan reads only the
columns a job needs and a drifted file fails loudly instead of silently.
"""

from pyspark.sql import types as T

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USER_BEHAVIOR = _schema(("user_id", _L), ("item_id", _L), ("category_id", _I), ("behavior", _S), ("ts", _TS))
ACCESS_LINES = _schema(("host", _S), ("line", _S))
MARKET_EVENTS = _schema(("user_id", _L), ("behavior", _S), ("channel", _S), ("ts", _TS))
AD_CLICKS = _schema(("user_id", _L), ("ad_id", _L), ("province", _S), ("city", _S), ("ts", _TS))
LOGINS = _schema(("user_id", _L), ("ip", _S), ("event_type", _S), ("ts", _TS))
ORDER_EVENTS = _schema(("order_id", _L), ("event_type", _S), ("tx_id", _S), ("ts", _TS))
RECEIPTS = _schema(("tx_id", _S), ("pay_channel", _S), ("ts", _TS))
LANDING_LINES = _schema(("feed", _S), ("line", _S))

#: Parsed access-log request rows.
ACCESS_REQUESTS = _schema(("host", _S), ("ip", _S), ("user_id", _S), ("ts", _TS), ("method", _S), ("url", _S))

TABLES: dict[str, T.StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "access_lines": ACCESS_LINES,
    "market_events": MARKET_EVENTS,
    "ad_clicks": AD_CLICKS,
    "logins": LOGINS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "landing_lines": LANDING_LINES,
}

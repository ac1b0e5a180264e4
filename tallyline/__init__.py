"""Sales analytics over e-commerce order lines, on Spark."""

from tallyline.session import build_session
from tallyline.sources.order_lines import read_order_lines, typed_lines
from tallyline.storage.store import TableStore

__all__ = ["TableStore", "build_session", "read_order_lines", "typed_lines"]

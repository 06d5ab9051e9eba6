"""Table sources: declared schemas, readers and the transaction feed."""

from .schemas import SCHEMAS
from .tables import Bank, distinct_requests, distinct_transactions, read_table, table_path

__all__ = ["SCHEMAS", "Bank", "read_table", "table_path", "distinct_transactions", "distinct_requests"]

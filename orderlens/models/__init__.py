"""Star schema views, table constraints and the incrementally updated tables derived from them."""

"""Reusable DataFrame operators: keys, numbering, multi-valued attributes, latest versions."""

from reelhouse.operators.keys import dense_keys, number_rows
from reelhouse.operators.latest import latest_by_key
from reelhouse.operators.tokens import first_token, split_tokens, token_bridge, token_dimension

__all__ = [
    "dense_keys", "number_rows", "latest_by_key", "first_token", "split_tokens", "token_bridge",
    "token_dimension",
]

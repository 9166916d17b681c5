"""Column-level building blocks: repeatable hashing, name cleaning, parsing helpers."""

from questflow.functions.hashing import fold_of, uniform_hash
from questflow.functions.text import clean_name, register_functions

__all__ = ["uniform_hash", "fold_of", "clean_name", "register_functions"]

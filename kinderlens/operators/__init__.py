"""DataFrame building blocks whose semantics plain Spark calls do not give directly."""

from kinderlens.operators.counting import count_by, value_counts
from kinderlens.operators.dedup import first_per_key
from kinderlens.operators.joins import broadcast_if_small, keep_matching, known_key_set, salted_join
from kinderlens.operators.labels import counts_with_labels
from kinderlens.operators.numbering import number_rows
from kinderlens.operators.ranking import top_k, top_k_per_group
from kinderlens.operators.reshape import flatten_fields, to_wide
from kinderlens.operators.union import union_by_priority

__all__ = [
    "broadcast_if_small",
    "count_by",
    "counts_with_labels",
    "first_per_key",
    "flatten_fields",
    "keep_matching",
    "known_key_set",
    "number_rows",
    "salted_join",
    "to_wide",
    "top_k",
    "top_k_per_group",
    "union_by_priority",
    "value_counts",
]

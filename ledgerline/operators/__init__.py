"""Relational building blocks shared by the jobs."""

from ledgerline.operators.conform import align, conform
from ledgerline.operators.relational import (
    DuplicateCodeError,
    anti_join_not_in,
    catalog_decoder,
    count_for_day,
    filter_day,
    filter_in_list,
    join_band,
    latest_per_group,
    lookup_value,
    resolve_codes,
)

__all__ = [
    "DuplicateCodeError",
    "align",
    "anti_join_not_in",
    "catalog_decoder",
    "conform",
    "count_for_day",
    "filter_day",
    "filter_in_list",
    "join_band",
    "latest_per_group",
    "lookup_value",
    "resolve_codes",
]

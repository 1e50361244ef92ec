"""Column expressions shared by the jobs."""

from tunefair.functions.columns import (
    any_credit_contains,
    any_credit_equals,
    encode_category,
    encode_gender,
    first_credit_containing,
    is_missing,
    nan_to_null,
    release_year,
    whole_number,
)

__all__ = [
    "any_credit_contains",
    "any_credit_equals",
    "encode_category",
    "encode_gender",
    "first_credit_containing",
    "is_missing",
    "nan_to_null",
    "release_year",
    "whole_number",
]

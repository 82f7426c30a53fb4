"""Validation rules applied to one profile row (one attribute shape)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise import model


def is_product_type(column_name: Column) -> Column:
    return F.upper(column_name) == F.lit(model.PRODUCT_TYPE_UPPER)


def has_comma_shape(type_guess: Column) -> Column:
    return type_guess.isin(*model.COMMA_SHAPES)


def escaping_flag(column_name: Column, type_guess: Column, quotes: Column) -> Column:
    """1 when a product type sample has an odd quote count, or a comma and no quotes."""
    bad = is_product_type(column_name) & (
        ((quotes % 2) == 1) | (has_comma_shape(type_guess) & (quotes == 0)))
    return F.when(bad, F.lit(1)).otherwise(F.lit(0)).cast("long")


def misuse_flag(column_name: Column, column_type: Column, type_guess: Column) -> Column:
    """1 when a declared non-list attribute (other than product type) holds commas."""
    bad = (~is_product_type(column_name) & column_type.isNotNull()
           & (F.upper(column_type) != F.lit(model.MULTI_STRING))
           & has_comma_shape(type_guess))
    return F.when(bad, F.lit(1)).otherwise(F.lit(0)).cast("long")


def recommend_type(column_name: Column, column_type: Column, type_guess: Column) -> Column:
    return (
        F.when(is_product_type(column_name), F.lit(model.MULTI_STRING))
        .when(has_comma_shape(type_guess), F.lit(model.MULTI_STRING))
        .when((type_guess == F.lit(model.NO_COMMA))
              & (F.upper(column_type) == F.lit(model.MULTI_STRING)), F.lit(model.STRING))
        .otherwise(F.coalesce(column_type, F.lit(model.UNKNOWN)))
    )


def severity(escaping: Column, misuse: Column) -> Column:
    return (F.when(escaping == 1, F.lit(model.HIGH))
            .when(misuse == 1, F.lit(model.MEDIUM))
            .otherwise(F.lit(model.NONE)))


def issue_reason(escaping: Column, misuse: Column) -> Column:
    return (F.when(escaping == 1, F.lit(model.REASON_ESCAPING))
            .when(misuse == 1, F.lit(model.REASON_MISUSE))
            .otherwise(F.lit(model.REASON_NONE)))

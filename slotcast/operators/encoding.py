"""Categorical encoders: label encoding and out-of-fold target encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from slotcast.functions.sql import number, quote, with_columns
from slotcast.operators.folds import FOLD, N_FOLDS, NO_FOLD, fold_or_default_expr
from slotcast.operators.lookup import lookup_join
from slotcast.operators.panel import with_row_index
from slotcast.storage import checkpoint

NULL_CODE = -1
UNSEEN_CODE = -2
PEER_COUNT = "n_peers"


def with_label_codes(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add each value's zero-based index among the column's sorted distinct values, or ``NULL_CODE`` for null."""
    codes_df = with_row_index(
        df.select(input_col).dropna().distinct(), [], [quote(input_col)], output_col
    )
    joined_df = lookup_join(df, codes_df, input_col)
    return joined_df.selectExpr(
        *map(quote, df.columns),
        f"int(coalesce({quote(output_col)}, {NULL_CODE})) AS {quote(output_col)}",
    )


def build_text_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index the distinct strings of several columns in one pass, as (_column, _text, _code) rows.

    ``_column`` is the column's position in ``columns``.
    """
    string_exprs = ", ".join(f"string({quote(name)})" for name in columns)
    distinct_df = (
        df.selectExpr(f"posexplode(array({string_exprs})) AS (_column, _text)")
        .dropna()
        .distinct()
    )
    return checkpoint(with_row_index(distinct_df, ["_column"], ["_text"], "_code"))


def with_text_codes(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace strings with their vocabulary codes, using ``NULL_CODE`` for null and ``UNSEEN_CODE`` for unseen values.

    The join key is the full string, so codes cannot collide.
    """
    for position, name in enumerate(columns):
        codes_df = vocabulary_df.where(f"_column = {position}").drop("_column")
        joined_df = lookup_join(
            with_columns(df, {"_text": f"string({quote(name)})"}), codes_df, "_text"
        )
        code_expr = f"nvl2(_text, coalesce(_code, {UNSEEN_CODE}), {NULL_CODE})"
        df = with_columns(joined_df, {name: code_expr}).drop("_text", "_code")
    return df


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a key as its out-of-fold mean target, smoothed towards the global mean.

    A training row is encoded from its peers: the labelled rows with the same key in the other folds. This
    prevents target leakage. Rows without a fold are encoded from all folds.
    """

    key: str
    peers: DataFrame
    prior: float | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, key_col: str, target_col: str, n_folds: int = N_FOLDS
    ) -> TargetEncoder:
        """Compute out-of-fold target statistics in one pass. ``train_df`` must include the fold column."""
        agg_exprs = (
            count(target_col).alias(PEER_COUNT),
            F.sum(target_col).alias("_peer_total"),
        )
        fold_stats_df = checkpoint(
            train_df.where(f"{quote(target_col)} IS NOT NULL")
            .groupBy(key_col, FOLD)
            .agg(*agg_exprs)
        )
        prior = fold_stats_df.selectExpr(
            f"sum(_peer_total) / sum({PEER_COUNT})"
        ).first()[0]
        other_folds_expr = f"explode(array_remove(sequence({NO_FOLD}, {n_folds - 1}), {FOLD})) AS _peers_of"
        peer_stats_df = (
            fold_stats_df.where(f"{quote(key_col)} IS NOT NULL")
            .selectExpr("*", other_folds_expr)
            .groupBy(key_col, "_peers_of")
            .agg(
                F.sum(PEER_COUNT).alias(PEER_COUNT),
                F.sum("_peer_total").alias("_peer_total"),
            )
        )
        return cls(key_col, peer_stats_df, prior)

    def encode(
        self, df: DataFrame, output_col: str, smoothing: float = 0.0
    ) -> DataFrame:
        """Add the target encoding and ``PEER_COUNT``. ``smoothing`` is the weight of the global mean, in rows."""
        keyed_df = with_columns(df, {"_peers_of": fold_or_default_expr(df)})
        prior = number(self.prior)
        weight = number(smoothing)
        output_exprs = {
            output_col: f"coalesce((_peer_total + {weight} * {prior}) / ({PEER_COUNT} + {weight}), {prior})",
            PEER_COUNT: f"coalesce({PEER_COUNT}, 0)",
        }
        joined_df = lookup_join(keyed_df, self.peers, [self.key, "_peers_of"])
        return with_columns(joined_df, output_exprs).drop("_peers_of", "_peer_total")

    def count_unfitted(self, df: DataFrame) -> int:
        """Count the distinct keys in ``df`` that fall back to the global mean."""
        return filter_unseen_keys(
            df.select(self.key).distinct(), self.peers, self.key
        ).count()


def filter_unseen_keys(
    keys_df: DataFrame, known_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the rows of ``keys_df`` (one row per key) whose key is not in ``known_df``."""
    return keys_df.join(known_df.select(key_col).distinct(), key_col, "left_anti")

"""Fill-in-the-middle (FIM): move a text's middle to the end so a causal model learns infilling (Bavarian et al., 2022)."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    left,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from slotcast.functions.sql import quote
from slotcast.llm.boundary_index import build_boundary_index, offset_at, token_count
from slotcast.llm.rows import seeded_id_hashes, text_or_empty

PLAIN_FORMAT = "plain"
# Order of the parts in each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the documents, using the SPM format for ``suffix_first_percent`` of those.

    ``sentinels`` mark the start of the prefix, suffix and middle. Sampling is deterministic given the seed and the
    document ID, so reruns and task retries produce the same result. Use a different seed for each epoch.
    """

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if len(set(self.sentinels)) != 3 or any(
            _can_overlap(*pair) for pair in product(self.sentinels, repeat=2)
        ):
            raise ValueError(
                "three different sentinels are needed, of which none can begin inside any of them"
            )

    def transform(self, docs: DataFrame, index: Column | None = None) -> DataFrame:
        """Add ``n_tokens``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text, without a shuffle.

        Two token boundaries are sampled as split points; if they coincide, the middle is empty. Texts that are not
        sampled, are null or empty, or contain a sentinel stay plain, with null lengths. Rows with the same ID, including
        null, get the same random values. Other columns pass through unless they share a name with an output column.

        ``index`` may be a precomputed ``build_boundary_index`` column, so that later epochs run entirely in the JVM.
        """
        hash_names = ("first", "second", "chosen", "ordered")
        hashed_df = docs.select(
            struct(*map(quote, docs.columns)).alias("row"),
            text_or_empty().alias("text"),
            (build_boundary_index() if index is None else index).alias("index"),
            *(
                hash_col.alias(name)
                for name, hash_col in zip(
                    hash_names, seeded_id_hashes(self.seed, len(hash_names))
                )
            ),
        )
        text, index, fim_format = F.col("text"), F.col("index"), F.col("form")
        split_points = [
            F.col(name) % (token_count(index) + 1) for name in ("first", "second")
        ]
        ranks_df = hashed_df.withColumns(
            {
                "form": self._form(text),
                "first": least(*split_points),
                "second": greatest(*split_points),
            }
        )
        start, end = (
            when(fim_format != PLAIN_FORMAT, offset_at(index, F.col(name)))
            for name in ("first", "second")
        )
        offsets_df = ranks_df.withColumns({"start": start, "end": end})

        start, end = F.col("start"), F.col("end")
        row = (
            F.col("row")
            .withField("n_tokens", token_count(index))
            .withField("form", fim_format)
            .withField("prefix_chars", start)
            .withField("middle_chars", end - start)
            .withField(
                "output",
                self._arrange(text, fim_format, start.cast("int"), end.cast("int")),
            )
        )
        return offsets_df.select(row.alias("row")).select("row.*")

    def restore(self, output: Column, fim_format: Column) -> Column:
        """Reconstruct the original text from the ``output`` of ``transform``."""
        restored = output
        for name, order in FIM_FORMATS.items():
            parts, remainder = {}, output
            for part in reversed(order):
                parts[part] = substring_index(remainder, self._sentinel(part), -1)
                remainder = substring_index(remainder, self._sentinel(part), 1)
            text = concat(parts["prefix"], parts["middle"], parts["suffix"])
            restored = when(fim_format == name, text).otherwise(restored)
        return restored

    def _form(self, text: Column) -> Column:
        is_plain = (F.col("chosen") % 100 >= self.percent) | (text == "")
        for sentinel in self.sentinels:
            is_plain |= text.contains(sentinel)
        return (
            when(is_plain, PLAIN_FORMAT)
            .when(F.col("ordered") % 100 < self.suffix_first_percent, "spm")
            .otherwise("psm")
        )

    def _arrange(
        self, text: Column, fim_format: Column, start: Column, end: Column
    ) -> Column:
        parts = {
            "prefix": left(text, start),
            "middle": substr(text, start + 1, end - start),
            "suffix": substr(text, end + 1),
        }
        output = text
        for name, order in FIM_FORMATS.items():
            formatted = concat(
                *(
                    col
                    for part in order
                    for col in (lit(self._sentinel(part)), parts[part])
                )
            )
            output = when(fim_format == name, formatted).otherwise(output)
        return output

    def _sentinel(self, part: str) -> str:
        return self.sentinels[FIM_FORMATS["psm"].index(part)]


def _can_overlap(outer: str, inner: str) -> bool:
    """Return whether ``inner`` can start inside ``outer``, so a sentinel plus adjacent text could form another."""
    suffixes = (outer[start:] for start in range(outer == inner, len(outer)))
    return any(
        suffix.startswith(inner) or inner.startswith(suffix) for suffix in suffixes
    )

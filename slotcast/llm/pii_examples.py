"""Generate labelled examples for an unlabelled corpus by inserting synthetic PII and hard negatives into its passages.

All values are randomly generated from format templates; none is taken from a real person.
"""

import math
import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    substring,
    xxhash64,
)

from slotcast.llm.pii_candidates import (
    CUE_WORDS,
    NON_PII_WORDS,
    iban_remainder,
    luhn_sum,
)
from slotcast.llm.rows import text_or_empty
from slotcast.operators.lookup import create_local_table
from slotcast.operators.sampling import sample_keys
from slotcast.storage import checkpoint_with_metric

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# In a format template, each placeholder below expands to one random character, and "{w}" to a word from the passage.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Formats by kind: first those that are PII in any context, then those that are PII only after a cue word.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        *("{w}@{w}.com", "{w}.{w}##@{w}.example.org", "{w} @ {w}.es"),
        *("{w} [at] {w} [dot] de", "{w}(at){w}.fr", "{w} at {w} dot com"),
    ],
    "ip": [
        *("1##.%#.1##.%", "%#[.]1##[.]%[.]%#", "%#.1##.%#[.]1##"),
        *("2~~~:~~~~:~~~:~~~~:~~~~:~~:~~~~:~~~~", "2~~~:~~~::~~~~:~~~"),
    ],
    "card": [
        *("4###############", "%###############", "37## ###### #####"),
        *("4### #### #### ####", "5###-####-####-####", "4###.####.####.####"),
    ],
    "phone": [
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "0%# #### ####",
            "0%##/#######",
        ),
        *(
            "+1 (%##) %##-####",
            "+%# %# ### ####",
            "+%# % ## ## ## ##",
            "00%# %## ######",
        ),
    ],
    "iban": [
        "DE00 #### #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
        "ES00" + "#" * 20,
        "GB00" + "^" * 18,
    ],
    "ssn": ["2##-%#-%###", "5##-%#-%###", "1## %# %###"],
    "secret": [
        "sk_" + "*" * 24,
        "*" * 40,
        "AK" + "^" * 18,
        "*" * 20 + "/" + "*" * 21 + "==",
    ],
}
_DIGEST_FORMATS = ["~" * 32, "~" * 40, "~" * 64]
_CUED_PII_FORMATS = {
    "phone": ["%#########", "%##-####", "%## ### ###", "0%#########"],
    "ssn": ["3##%#%###"],
    "secret": [*_DIGEST_FORMATS, "{w}{w}##!", "*" * 12],
}
# Hard negatives: dates and times, amounts, versions, product codes, digests, and file and package names.
_NON_PII_FORMATS = [
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/1#/20##",
        "20##-0%-2# 1#:3#:4#",
        "1#:2#:3#",
        "19##-20##",
        "19## 19## 20## 20##",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%## ### ### ###",
        "%.########",
        "%#.######",
        "%# %# %# %# %#",
        "%## %# %### % %##",
    ),
    *("v%.#.####.#####", "%.#.%###.%##", "%##.9##.8##.7##"),
    *(
        "978-#-###-#####-#",
        "978##########",
        "17########",
        "17###########",
        "%#######",
        "%########",
        "EU## 20## ####",
    ),
    *(*_DIGEST_FORMATS, "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~"),
    *("{w}_{w}_20##_{w}", "{w}/{w}/20##/{w}-{w}", "{w}@%.#.##", "{w}{w}{w}"),
]
# Formats that count as negatives only after a non-PII cue word.
_CUED_NON_PII_FORMATS = [
    "%" + "#" * 15,
    "%### #### #### ####",
    "%##-%##-####",
    "%##-%#-%###",
    "%##-#######-#######",
    "^" * 16,
]
_CUE_TEMPLATES = (
    "{cue} {value}",
    "{cue}: {value}",
    '{cue} = "{value}"',
    "{cue}='{value}'",
    "{cue} {w} {value}",
)
_TYPO_RATE = 0.2
_PASSAGE_CHARS = 200


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 20_000, n_passages: int = 2000, seed: int = 42
) -> DataFrame:
    """Return at least ``n_examples`` short texts with ground-truth ``spans``. About half are hard negatives.

    The context comes from ``n_passages`` uniformly sampled documents, so it matches the languages of the corpus.
    Digits and at signs are stripped from the context, because any real PII in it would be unlabelled.
    """
    sampled_ids = broadcast(sample_keys(docs, "doc_id", n_passages, seed))
    text = text_or_empty()
    start = 1 + pmod(
        xxhash64("doc_id", lit(seed)), greatest(length(text) - _PASSAGE_CHARS, lit(1))
    )
    passage = regexp_replace(
        substring(text, start.cast("int"), _PASSAGE_CHARS), "[0-9@]", ""
    )
    empty_passage = create_local_table(docs.sparkSession, [("",)], "passage string")
    passages = (
        docs.join(sampled_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min(passage).alias("passage"))
    )
    passages, passage_count = checkpoint_with_metric(
        passages.select("passage").union(empty_passage)
    )
    examples_per_passage = math.ceil(n_examples / passage_count)

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for batch in batches:
            examples = []
            for passage in batch["passage"].to_pylist():
                rng = random.Random(f"{seed} {passage}")
                examples += [
                    _make_example(passage, rng) for _ in range(examples_per_passage)
                ]
            yield pa.RecordBatch.from_pylist(
                examples, pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
            )

    return passages.mapInArrow(generate_batches, EXAMPLES_SCHEMA)


def _make_example(passage: str, rng: random.Random) -> dict:
    words = re.findall(r"[^\W\d_]{2,}", passage.lower()) or ["lorem", "ipsum", "dolor"]
    kind, formats, cues = _choose_formats(rng)
    value = _with_check_digits(
        kind, _fill_template(rng.choice(formats), words, rng), rng
    )
    cue_template = (
        rng.choice(_CUE_TEMPLATES)
        if cues
        else rng.choice(("{value}",) * 4 + _CUE_TEMPLATES[1:3])
    )
    rendered = cue_template.format(
        cue=rng.choice(cues.split() or words), w=rng.choice(words), value="\0"
    )
    prefix, suffix = rendered.split("\0")

    tokens = passage.split(" ")
    insert_at = rng.randint(0, len(tokens))
    trailing_number = _fill_template(
        rng.choice(("",) * 12 + (" %#", " 20##", " %##")), words, rng
    )
    before = " ".join([*tokens[:insert_at], prefix])
    after = " ".join(
        [
            suffix + trailing_number + rng.choice(("", "", ".", ",", "!", "\n")),
            *tokens[insert_at:],
        ]
    )
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
        if kind
        else []
    )
    return {"text": before + value + after, "spans": spans}


def _choose_formats(rng: random.Random) -> tuple[str | None, list[str], str]:
    """Return a random PII kind (None for a hard negative), its format templates and its cue words, if any."""
    roll, use_cue = rng.random(), rng.random() < 0.5
    if roll < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_FORMATS))
        return kind, _UNAMBIGUOUS_FORMATS[kind], CUE_WORDS[kind] * use_cue
    if roll < 0.5:
        kind = rng.choice(list(_CUED_PII_FORMATS))
        return kind, _CUED_PII_FORMATS[kind], CUE_WORDS[kind]
    return (
        (None, _NON_PII_FORMATS, NON_PII_WORDS * use_cue)
        if roll < 0.9
        else (None, _CUED_NON_PII_FORMATS, NON_PII_WORDS)
    )


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    return re.sub(
        r"\{w\}|[#%~^*]",
        lambda match: rng.choice(_ALPHABETS.get(match[0], words)),
        template,
    )


def _with_check_digits(kind: str | None, value: str, rng: random.Random) -> str:
    """Set valid check digits on a card number or IBAN, skipping a fraction of values to simulate typos."""
    if rng.random() < _TYPO_RATE:
        return value
    if kind == "card":
        return value[:-1] + str(-luhn_sum(re.sub(r"\D", "", value[:-1]) + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value

"""Synthetic annotated sentences for training a span model when no labelled data is available.

All values are random. The same formats appear as both PII and hard negatives, so the model has to
learn from context when the format is ambiguous.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.workspace import materialize

# Each placeholder in a format is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# Per kind: cue prefixes, unambiguous formats, and ambiguous formats that are PII only after a cue.
_TEMPLATES_BY_KIND = {
    "email": (
        ["mail me: ", "contact ", "write to "],
        ["~~~~~ [at] ~~~~~~ [dot] com", "~~~~.~~~~~~(at)~~~~.org", "~~é~~#@~~~~~~~.fr"],
        [],
    ),
    "ip": (
        ["client ", "login from ", "IP: "],
        [
            "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "fe80::%%%%:%%%:%%%%:%%%%",
            "2a%%:%%%%::%%%%",
        ],
        [],
    ),
    "card": (
        ["card number ", "Visa: ", "paid by credit card "],
        [],
        [
            "################",
            "#### #### #### ####",
            "####.####.####.####",
            "####-######-#####",
        ],
    ),
    "phone": (
        ["call ", "Tel.: ", "my mobile is "],
        ["(###) ###-####", "+# (###) ###-####", "+## ### #######"],
        [
            "###-###-####",
            "###.###.####",
            "0### #######",
            "##########",
            "0# ## ## ## ##",
        ],
    ),
    "national_id": (
        ["SSN: ", "social security no. "],
        [],
        ["###-##-####", "#########"],
    ),
    "iban": (
        ["IBAN ", "transfer to "],
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR##" + " ####" * 5 + " ###",
        ],
        [],
    ),
    "secret": (
        ['token = "', "api_key: ", "Bearer ", "SECRET=", "access key '"],
        ["AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
        ["%" * 32, "%" * 40, "%" * 64, "#" + "^" * 39, "#" + "*" * 23, "#" + "*" * 39],
    ),
}
_PASSWORD_TEMPLATES = (
    ["password: ", 'pwd = "', "passwd="],
    ["~~~~~~##!", "**********", "^~~~~#~~~##"],
)
_NEUTRAL_PREFIXES = ["", "and then ", "as seen with ", "Es war ", "voici ", 'it says "']
_NON_PII_PREFIXES = [
    "order ",
    "invoice #",
    "commit ",
    "checksum: ",
    "serial no. ",
    'sha256 = "',
]
_NON_PII_TEMPLATES = [
    "##:##:##",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~/~~~~~~~/20##/~~~~~-~~~~~~",
    "~~~~~~~~_~~~~~~_~~~~~_v#",
    "978##########",
]
_NON_PII_PASSWORDS = ["required", "<password>", "xxxxxxxx", "forgotten"]
_SUFFIXES = ["", ".", " and so on", '" was all', ", thanks", "\nNext line"]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate short documents annotated with ``spans``, in the schema that ``pii.fit`` expects."""
    templates = F.split(F.lit("\n".join(map("\t".join, _iter_templates()))), "\n")

    def choose_random(choices: Column, *salt: Column) -> Column:
        hash_value = F.xxhash64(F.lit(seed), "doc_id", *salt)
        return choices[F.pmod(hash_value, F.size(choices)).cast("int")]

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabets = (
            F.when(char == key, alphabet) for key, alphabet in _ALPHABETS.items()
        )
        return choose_random(F.split(F.coalesce(*alphabets, char), ""), position)

    kind, prefix, value_format = (F.col("template")[index] for index in range(3))
    value = F.array_join(F.transform(F.split(value_format, ""), fill_placeholder), "")
    start = F.length(prefix).alias("start")
    end = F.length(F.concat(prefix, value_format)).alias("end")
    return materialize(
        spark.range(n_examples)
        .toDF("doc_id")
        .withColumn("template", F.split(choose_random(templates), "\t"))
        .select(
            "doc_id",
            F.concat(
                prefix, value, choose_random(F.lit(_SUFFIXES), F.lit("tail"))
            ).alias("text"),
            F.array_compact(
                F.array(F.when(kind != "", F.struct(kind.alias("kind"), start, end)))
            ).alias("spans"),
        )
    )


def _iter_templates() -> Iterator[tuple[str, str, str]]:
    """Yield every (kind, prefix, format) template. Negative examples have an empty kind."""
    for kind, (prefixes, unambiguous, ambiguous) in _TEMPLATES_BY_KIND.items():
        yield from product([kind], [*prefixes, *_NEUTRAL_PREFIXES], unambiguous)
        yield from product([kind], 2 * prefixes, ambiguous)
        yield from product([""], [*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES], ambiguous)
    yield from product(
        [""], [*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES], _NON_PII_TEMPLATES
    )
    yield from product(["secret"], *_PASSWORD_TEMPLATES)
    yield from product([""], _PASSWORD_TEMPLATES[0], _NON_PII_PASSWORDS)

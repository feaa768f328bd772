"""Secret scanning using only built-in Spark functions, with no shuffle.

A high-recall pattern finds candidates. A random forest trained on labelled findings then filters out false positives
based on length, character transitions, dictionary coverage, path and context words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.evaluation import with_pushdown_barrier
from planledger.llm.corpus import text_or_empty
from planledger.llm.forest import Forest, fit_forest
from planledger.llm.matches import any_word_pattern, find_matches

MIN_SCORE = 0.5
MAX_TRAINING_FINDINGS = 20_000

_SHOWN_CHARS = 3

_KEY_CHAR = "[A-Za-z0-9+/_-]"
_QUOTED_VALUE = r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])"""
_BARE_VALUE = r"""(?<==)[^\s"'=&;,]{8,}+=*+"""
_PASSWORD_IN_URL = r"(?<=:)[^\s/:@]{8,}+(?=@)"
_LONG_RUN = f"{_KEY_CHAR}{{20,}}+={{0,2}}"
CANDIDATE = (
    f"(?<!{_KEY_CHAR})(?:{_QUOTED_VALUE}|{_BARE_VALUE}|{_PASSWORD_IN_URL}|{_LONG_RUN})"
)

# Words that are common in identifiers, paths and placeholders but rare in random keys.
DICTIONARY = """
    abstract access account admin api application auth base build cache change class client com config connection
    content controller create data default delete demo develop docs dummy environment error event example factory fake
    field file format get github handler here home http image index info input insert interface internal item java key
    lib list load local main manager message method model module name net node not number object org output package
    page pass password path placeholder private process product project property provider public python read redacted
    replace request resource response result sample secret server service session set settings source src static
    string system table template test text the this time token type update url user util value var version view with
    www xxx your
""".split()

# Fragments of variable names that indicate a credential or a harmless random-looking value, respectively.
_SECRET_NAMES = (
    "secret",
    "token",
    "passw",
    "pwd",
    "senha",
    "key",
    "credential",
    "bearer",
    "auth",
)
_HARMLESS_NAMES = (
    "commit",
    "revision",
    "sha",
    "md5",
    "checksum",
    "digest",
    "hash",
    "etag",
    "integrity",
    "uuid",
    "id",
)
_PLACEHOLDER_WORDS = ("example", "sample", "placeholder", "dummy", "fake", "todo")

# Path fragments typical of real credentials and of false positives, respectively.
_SETTINGS_PATHS = (
    "env",
    "config",
    "settings",
    "secrets",
    "credentials",
    "deploy",
    "yml",
    "yaml",
    "properties",
)
_HARMLESS_PATHS = (
    "test",
    "tests",
    "docs",
    "examples",
    "fixtures",
    "lock",
    "changelog",
    "readme",
    "md",
)

# Key prefixes used by well-known services.
_ISSUER_PREFIX = (
    "^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ)"
)


def _build_features() -> dict[str, Column]:
    """Build the feature columns from a finding's `value`, its `before` and `after` context, and its `path`."""
    value, before, after, path = (
        F.coalesce(name, F.lit("")) for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    variable_name = F.regexp_extract(before, r"([\p{L}\p{N}_.-]*)[^\p{L}\p{N}\n]*\z", 1)
    dictionary_pattern = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "separators": match_rate("[-_/.]"),
        "hexadecimal": value.rlike("^[0-9A-Fa-f]++$"),
        "letter_digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_transitions": match_rate(
            "(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"
        ),
        "lower_case_transitions": match_rate("[a-z](?=[a-z])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(value, dictionary_pattern, "")) / length,
        "in_url": before.rlike(r"://[^\s/:@]++:\z")
        | value.rlike(r"://[^/:@]++:[^/:@]++@"),
        "issuer_prefix": value.rlike(_ISSUER_PREFIX),
        "settings_path": path.rlike(any_word_pattern(_SETTINGS_PATHS)),
        "harmless_path": path.rlike(any_word_pattern(_HARMLESS_PATHS)),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "secret_name": variable_name.rlike("(?i)" + "|".join(_SECRET_NAMES)),
        "harmless_name": variable_name.rlike(any_word_pattern(_HARMLESS_NAMES)),
        "placeholder_nearby": F.concat_ws(" ", before, after).rlike(
            any_word_pattern(_PLACEHOLDER_WORDS)
        ),
    }
    return {feature: column.cast("double") for feature, column in features.items()}


def find_secret_candidates(docs: DataFrame, *, path: str | None = None) -> DataFrame:
    """Return one row per candidate for labelling: `doc_id`, `path`, `start`, `end`, `value`, `before` and `after`.

    `path` optionally names the column that holds each document's source path.
    """
    path_col = (F.col(path) if path else F.lit(None)).cast("string")
    return docs.select(
        "doc_id",
        path_col.alias("path"),
        F.inline(find_matches(text_or_empty(), CANDIDATE)),
    )


def fit_secret_filter(
    findings: DataFrame, *, max_findings: int = MAX_TRAINING_FINDINGS, seed: int = 1
) -> Forest:
    """Train on `find_secret_candidates` rows with a non-null `is_secret`, downsampling to at most `max_findings`."""
    features = [column.alias(feature) for feature, column in _build_features().items()]
    labelled = findings.filter(F.col("is_secret").isNotNull())
    examples = labelled.select(
        F.col("is_secret").cast("double").alias("label"), *features
    )
    return fit_forest(examples, max_rows=max_findings, seed=seed)


def find_secrets(
    docs: DataFrame,
    forest: Forest,
    *,
    path: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan the full `text` and return one row per candidate whose fraction of forest votes is at least `min_score`.

    Each finding has `doc_id`, `start` and `end` (code point offsets, end exclusive), `score`, a masked `preview` and
    `value_sha256` for grouping leaks of the same credential. The credential itself is not included in the output.

    Null or empty text has no findings, and a null path provides no signal. `min_score` is inclusive. Null ids pass
    through, and duplicate rows produce duplicate findings. Other columns are ignored, and empty input returns an empty
    result.
    """
    features = F.struct(
        *[column.alias(feature) for feature, column in _build_features().items()]
    )
    candidates = find_secret_candidates(docs, path=path).withColumn(
        "features", with_pushdown_barrier(features)
    )
    scored = candidates.select("*", "features.*").withColumn(
        "score", with_pushdown_barrier(forest.votes())
    )
    return scored.filter(F.col("score") >= min_score).select(
        "doc_id",
        "start",
        "end",
        "score",
        F.concat(F.left("value", F.lit(_SHOWN_CHARS)), F.lit("...")).alias("preview"),
        F.sha2("value", 256).alias("value_sha256"),
    )

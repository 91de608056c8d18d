"""Secret detection and redaction using only DataFrame functions.

A high-recall regex finds candidates, and a random forest trained on labelled findings filters out
the false positives. Each document is scanned within its own row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    lower,
    nvl,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from afterbell.functions.sql import unused_name
from afterbell.llm.columns import with_struct_fields
from afterbell.llm.forest import Forest, train_forest

MASK = "[SECRET]"

_CONTEXT_CHARS = 64
_CONTEXT_WORDS = 5

# Name suffixes that indicate a credential. "pass" must be a separate word.
_SECRET_NAME = (
    r"(?:(?i:password|passwd|passphrase|pwd|secret|token|key|credential)"
    r"|(?<![A-Za-z])(?i:pass)|(?<=[a-z])Pass)"
)
# A quoted value ends at its closing quote. An unquoted value ends at whitespace, or at a separator
# that ends the phrase or precedes the next setting.
_VALUE = (
    r"""(?:"(?!-----)(?:[^"\\\r\n]|\\.){6,}+(?=")|'(?!-----)(?:[^'\\\r\n]|\\.){6,}+(?=')"""
    r"""|["']?(?!-----)(?:[^\s"',;&]|[,;&](?![\s"']|$|\w{1,30}(?: \w{1,30})?[=:])){6,}+)"""
)
# Value prefixes: an assignment, CLI option or XML element with a credential-like name, or a URL
# username. Each starts with a rare character, so the expensive subpatterns are rarely evaluated.
_ASSIGNED_VALUE = (
    rf"""[:=](?<={_SECRET_NAME}["']?[ \t]{{0,4}}[:=])[=>]?[ \t]*+{_VALUE}"""
)
_OPTION, _ELEMENT, _URL_USER = (
    r"--[a-z][\w-]{1,40}+",
    r"<[\w:.-]{3,40}+",
    r"://[^\s:/@]*+:",
)
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----|(?:\s++[\w+/=]{16,}+)*+)"
)


def _long_token_pattern(extra_chars: str, prefix: str) -> str:
    """Build a regex for 16 or more word characters or ``extra_chars``, following ``prefix``.

    The token must contain a digit or a non-leading uppercase letter. A trailing equals sign counts
    as padding, unless a value follows it, which makes the token the name in an assignment.
    """
    return (
        rf"{prefix}(?=[\w{extra_chars}]{{16}})"
        rf"(?=[A-Za-z_{extra_chars}]*+\d|[\w{extra_chars}][a-z_{extra_chars}]*+[A-Z])"
        rf"[\w{extra_chars}]++(?:\.[\w-]{{8,}}+)*+"
        rf"""(?:(?!{_ASSIGNED_VALUE}|=["']?[\w+/-])={{1,2}})?"""
    )


_PREFIXED_PATTERNS = [
    _PRIVATE_KEY,
    _ASSIGNED_VALUE,
    rf"{_OPTION}(?<={_SECRET_NAME})[ \t]++(?!-){_VALUE}",
    rf"{_ELEMENT}(?<={_SECRET_NAME})>[^<\r\n]{{6,}}+(?=</)",
    rf"{_URL_USER}[^\s@/]{{3,}}+(?=@)",
    # In a URL or dotted name, a slash is a token delimiter. Elsewhere it is a Base64 character.
    _long_token_pattern("+-", "[./]"),
]
_CANDIDATE = rf"(?=[-:=<./])(?:{'|'.join(_PREFIXED_PATTERNS)})|" + _long_token_pattern(
    "+/-", r"(?<![\w+/.-])(?!//)"
)
# A match is at least seven characters long, so a context window overlaps at most this many others.
_CONTEXT_MATCHES = -(-_CONTEXT_CHARS // 7)
_CANDIDATE_PREFIX = (
    rf"""^(?:{_URL_USER}|(?:[:=][=>]?[ \t]*+|{_OPTION}[ \t]++)["']?|{_ELEMENT}>"""
    r"|\.|/(?!.*/))?"
)

# Credential prefixes used by well-known services.
_KNOWN_SECRET_PREFIX = r"^(?:AKIA|ASIA|gh[opsru]_|github_pat_|glpat-|xox[abps]-|[sr]k[-_]|AIza|hf_|eyJ|-----BEGIN)"

# Words that are common in placeholders, identifiers and paths, but not in random strings.
DICTIONARY = (
    "access account admin api app args array auth base buffer build cache change class client code "
    "config content create data default demo docs dummy edit enter env error event example fake "
    "file form get handler here hidden home http image index info input insert item key list load "
    "local main manager model name new news none null number object option page pass path "
    "placeholder post private public read redacted release replace report request response result "
    "sample secret self server service session set static store string test text the this time "
    "todo token type update user util value version view with word write your"
).split()

# Context keywords that indicate a password, any credential, a non-sensitive identifier, or a
# placeholder.
_PASSWORD_WORDS = "pass passphrase passwd password pwd".split()
_SECRET_WORDS = (
    _PASSWORD_WORDS
    + (
        "access apikey auth authorization bearer credential credentials key private secret token"
    ).split()
)
_IDENTIFIER_WORDS = (
    "build cache card checksum commit digest etag fingerprint hash id integrity md order primary "
    "public request revision serial sha trace uuid version"
).split()
_PLACEHOLDER_WORDS = "demo dummy example fake placeholder replace sample".split()

# Stop words, which are common in messages but rare in passphrases.
_STOP_WORDS = (
    "a an and at be for in is it must not of or please the this to you your".split()
)

# Patterns for test or documentation paths, and for configuration paths.
_EXAMPLE_PATH = (
    r"(?i)(?<![a-z])(?:tests?|spec|fixtures?|examples?|docs?|readme)(?![a-z])"
)
_CONFIGURATION_PATH = (
    r"(?i)\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|pem)$"
)


def _words(text: Column) -> Column:
    split_camel_case = regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")
    return regexp_extract_all(lower(split_camel_case), lit(r"\p{L}+"), 0)


def extract_finding_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Encode a candidate and its context as an array of small integers. Inputs must be non-null."""
    length = greatest(F.length(value), lit(1))

    def match_ratio_bucket(pattern: str) -> Column:
        return 20 - F.length(regexp_replace(value, pattern, "")) * 20 / length

    left_context = right(before, lit(_CONTEXT_CHARS))
    right_context = left(after, lit(_CONTEXT_CHARS))
    preceding_words = F.slice(reverse(_words(left_context)), 1, _CONTEXT_WORDS)

    def keyword_distance(
        keywords: list[str], context_words: Column = preceding_words
    ) -> Column:
        position = array_position(
            transform(context_words, lambda word: word.isin(keywords)), True
        )
        return pmod(position - 1, lit(_CONTEXT_WORDS + 1))

    leading_chars = left(value, lit(24))
    features = [
        least(length / 2, lit(40)),
        # Character class features: transition rate, diversity and composition.
        regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) * 20 / length,
        size(array_distinct(split(leading_chars, ""))) * 10 / least(length, lit(24)),
        match_ratio_bucket("[0-9]"),
        match_ratio_bucket("[A-Z]"),
        match_ratio_bucket("[^a-zA-Z0-9]"),
        match_ratio_bucket("[A-Z]?[a-z]{3,}"),
        match_ratio_bucket("(?i)[aeiou]"),
        least(regexp_count(value, lit("[-_./]")), lit(8)),
        value.contains(" "),
        value.rlike("^[0-9a-fA-F-]+$"),
        value.rlike(_KNOWN_SECRET_PREFIX),
        value.rlike(r"^[$<{%\[*]|[(\[]"),
        match_ratio_bucket(
            f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"
        ),
        value.rlike(rf"(?i)(?<!\S)(?:{'|'.join(_STOP_WORDS)})(?!\S)"),
        path.rlike(_EXAMPLE_PATH),
        path.rlike(_CONFIGURATION_PATH),
        keyword_distance(_PASSWORD_WORDS),
        keyword_distance(_SECRET_WORDS),
        keyword_distance(_IDENTIFIER_WORDS),
        keyword_distance(_PLACEHOLDER_WORDS),
        keyword_distance(
            _PLACEHOLDER_WORDS, F.slice(_words(right_context), 1, _CONTEXT_WORDS)
        ),
        left_context.rlike(r"""(?:[:=>]|--[\w-]+\s)\s*["']?$"""),
        left_context.rlike(r"(?:[./]|base64,)$"),
        right_context.startswith("@"),
    ]
    return array(*(feature.cast("int") for feature in features))


def train_secret_filter(
    findings: DataFrame, max_findings: int = 200_000, **options: int
) -> Forest:
    """Train the false positive filter on labelled findings.

    ``findings`` must have the columns ``value``, ``before`` and ``after`` (the surrounding text),
    ``path`` and ``is_secret``. At most ``max_findings`` distinct rows are sampled by hash. Null
    strings are treated as empty, and unlabelled rows are dropped. With no training data, the filter
    keeps every candidate. ``options`` are passed to ``train_forest``.
    """
    input_cols = ["value", "before", "after", "path"]
    labelled = findings.where("is_secret IS NOT NULL").select(
        *(coalesce(name, lit("")).alias(name) for name in input_cols),
        col("is_secret").cast("boolean").alias("label"),
    )
    keyed = labelled.distinct().withColumn("draw_key", xxhash64(*input_cols, "label"))
    sample = keyed.orderBy("draw_key").limit(max_findings)
    features = extract_finding_features(*map(col, input_cols)).alias("features")
    return train_forest(sample.select("draw_key", "label", features), **options)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array by doubling, since appending would be quadratic."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: x + nvl(get(acc, i - offset), lit(0)))

    steps = sequence(lit(0), log2(size(numbers)).cast("int"))
    return aggregate(steps, numbers, add_shifted)


def scan_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Detect and mask secrets, adding ``n_candidates``, ``secrets`` and ``redacted_text``.

    A secret is a candidate whose ``score`` is at least ``threshold``. Each is reported with its
    ``start`` (zero-based, in code points) and ``length``, but not its value. ``path`` names a
    column containing the file path or source; null paths are treated as empty.

    Null text has no candidates and stays null, and text without secrets is unchanged. Texts are
    scanned in full regardless of length. Duplicate rows are preserved, and empty input gives empty
    output. Existing columns with an output column's name are overwritten; others pass through.
    """
    df, temp_cols = documents, []

    def add_temp_column(column: Column) -> Column:
        nonlocal df
        temp_cols.append(unused_name("step"))
        df = with_struct_fields(df, struct(column), temp_cols[-1:])
        return col(temp_cols[-1])

    text = coalesce("text", lit(""))
    source_path = coalesce(path, lit("")) if path else lit("")
    matches = add_temp_column(regexp_extract_all(text, lit(_CANDIDATE), 0))
    gaps = add_temp_column(when(size(matches) > 0, split(text, _CANDIDATE)))
    lengths = transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
    end_offsets = add_temp_column(when(size(matches) > 0, _prefix_sums(lengths)))
    prefixes = add_temp_column(
        transform(matches, lambda match: regexp_extract(match, _CANDIDATE_PREFIX, 0))
    )
    values = add_temp_column(
        transform(matches, lambda match: regexp_replace(match, _CANDIDATE_PREFIX, ""))
    )

    def extract_features(value: Column, i: Column) -> Column:
        return extract_finding_features(
            value, left_contexts[i], right_contexts[i], source_path
        )

    # Build context windows from adjacent matches and gaps, because seeking to each offset in a
    # long text would be quadratic.
    width, match_offsets = lit(_CONTEXT_CHARS), range(1, _CONTEXT_MATCHES + 1)
    tails = add_temp_column(
        transform(matches, lambda match, i: right(concat(gaps[i], match), width))
    )
    heads = add_temp_column(
        transform(matches, lambda match, i: left(concat(match, gaps[i + 1]), width))
    )

    def build_left_context(prefix: Column, i: Column) -> Column:
        preceding = (get(tails, i - offset) for offset in reversed(match_offsets))
        return right(concat_ws("", *preceding, gaps[i], prefix), width)

    def build_right_context(_: Column, i: Column) -> Column:
        following = (get(heads, i + offset) for offset in match_offsets)
        return left(concat_ws("", gaps[i + 1], *following), width)

    left_contexts = add_temp_column(transform(prefixes, build_left_context))
    right_contexts = add_temp_column(transform(prefixes, build_right_context))
    scores = add_temp_column(
        transform(transform(values, extract_features), forest.probability)
    )

    def build_span(value: Column, i: Column) -> Column:
        start = end_offsets[i] - F.length(value)
        length = F.length(value)
        return struct(
            start.alias("start"), length.alias("length"), scores[i].alias("score")
        )

    def redact_match(value: Column, i: Column) -> Column:
        replacement = when(scores[i] >= threshold, lit(MASK)).otherwise(value)
        return concat(prefixes[i], replacement, gaps[i + 1])

    secrets = F.filter(
        transform(values, build_span), lambda span: span["score"] >= threshold
    )
    redacted = concat(gaps[0], array_join(transform(values, redact_match), ""))
    output_cols = {
        "n_candidates": size(matches).cast("long"),
        "secrets": secrets,
        "redacted_text": coalesce(
            when(array_max(scores) >= threshold, redacted), "text"
        ),
    }
    return df.withColumns(output_cols).drop(*temp_cols)

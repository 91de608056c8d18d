"""Labelled findings for training the secret filter until a team has its own triaged findings.

All data is synthetic. Values are derived from hashes of the row id, formatted as credentials or
common false positives, and embedded in context that distinguishes the two classes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat_ws,
    expr,
    inline,
    left,
    lit,
    pmod,
    sha2,
    split,
    struct,
    translate,
    unhex,
    xxhash64,
)

# Value formats, as SQL expressions over these columns: hex, mixed, base64 and digits (random
# strings), word and other (common words), and n (an integer from 0 to 15).
_PROVIDER_TOKENS = [
    "concat('AKIA', upper(left(mixed, 16)))",
    "concat('ghp_', left(mixed, 36))",
    "concat('glpat-', left(mixed, 20))",
    "concat('xoxb-', left(digits, 12), '-', left(mixed, 24))",
    "concat('sk_live_', left(mixed, 24))",
    "concat('sk-', left(mixed, 32 + n))",
    "concat('AIza', left(mixed, 35))",
    "concat('eyJ', left(mixed, 20), '.eyJ', right(mixed, 30), '.', reverse(left(mixed, 43)))",
    r"concat('-----BEGIN PRIVATE KEY-----\n', base64, '\n-----END PRIVATE KEY-----')",
]
_DIGESTS = [
    "left(hex, 16 + 2 * n)",
    "left(hex, 32)",
    "left(hex, 40)",
    "left(hex, 64)",
    "upper(left(hex, 32 + n))",
    "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
]
_RANDOM_TOKENS = [
    "left(mixed, 20 + 2 * n)",
    "left(base64, 40)",
    "concat(left(base64, 43), '=')",
]
_PASSWORDS = [
    "left(mixed, 8 + n)",
    "concat(initcap(word), left(digits, 2 + n % 3), '!')",
    "concat(word, left(digits, 1 + n % 4))",
    "concat(left(mixed, 5), '#', right(mixed, 4 + n % 5))",
    "concat(translate(initcap(word), 'aeio', '@310'), other)",
    "concat(initcap(word), left(digits, 1), substr(';,&%', 1 + n % 4, 1), left(mixed, 3 + n % 5))",
    "concat(word, '-', initcap(other), '-', left(digits, 2 + n % 3))",
]
_PASSPHRASES = [
    "concat_ws(' ', word, other, reverse(word), concat(other, 's'))",
    "concat_ws(' ', initcap(word), other, left(digits, 2), reverse(other))",
]
_PLACEHOLDERS = [
    "elt(1 + n % 4, 'your_api_key_here', 'YOUR-TOKEN-HERE', 'changeme', 'replace_this_value')",
    "elt(1 + n % 4, 'password', 'example-secret', '[SECRET]', 'REDACTED')",
    "repeat(elt(1 + n % 4, 'x', 'X', '0', '*'), 8 + 2 * n)",
    "concat(elt(1 + n % 3, 'ghp_', 'sk-', 'AKIA'), repeat(IF(n < 8, 'x', 'X'), 16 + n))",
    "concat('$', '{', upper(word), '_PASSWORD}')",
    "concat('<', word, '-token>')",
    "elt(1 + n % 4, 'os.environ[', 'get_secret()', 'self.access_token', 'config.api_key')",
]
_PLAIN_WORDS = [
    "concat(word, 'ing')",
    "concat(initcap(word), 's.')",
    "concat(word, '_', other)",
]
_MESSAGES = [
    "concat('Please enter the ', word, ' ', other)",
    "concat(initcap(word), ' must be at least ', n, ' ', other, 's')",
    "concat('a ', word, ' of ', other)",
]
_BENIGN_VALUES = [
    "left(digits, 16 + n % 5)",
    "regexp_replace(left(digits, 16), '(.{4})(?=.)', '$1-')",
    "concat(word, '-', other, '-report-20', left(digits, 2))",
    "concat('/static/', word, '/', left(digits, 4), '/', other)",
    "concat('get', initcap(word), initcap(other), 'Handler', left(digits, n % 3))",
    "upper(concat(word, '_', other, '_version_', n))",
    "upper(concat(word, other, reverse(word)))",
    "concat(initcap(word), initcap(other), initcap(reverse(word)), 'Factory', left(digits, n % 3))",
    "upper(concat_ws('_', left(word, 3), left(mixed, 5), other, left(digits, 3), right(word, 3)))",
    "concat_ws('-', word, concat('x', left(digits, 2), '_64'), other, concat('v', n))",
]

# Context templates, with "|" as the placeholder for the value.
_SECRET_TEMPLATES = [
    'token = "|"',
    'TOKEN = "|"',
    "api_key: |",
    "API_KEY=|",
    '"client_secret": "|",',
    "accessToken = '|';",
    "aws_secret_access_key = |",
    "Authorization: Bearer |",
    "the secret key is |",
    "--token |",
    "<apiKey>|</apiKey>",
    "https://host.invalid/items?access_token=|&page=2",
]
_QUOTED_PASSWORD_TEMPLATES = [
    'password = "|"',
    "passphrase: '|'",
    '"pass": "|",',
    "<password>|</password>",
]
_PASSWORD_TEMPLATES = [
    *_QUOTED_PASSWORD_TEMPLATES,
    "DB_PASSWORD=|",
    "MAIL_PASS=|",
    "pwd: |",
    "--password |",
    "postgres://admin:|@db.invalid/main",
]
_IDENTIFIER_TEMPLATES = [
    "commit |",
    "sha256: |",
    'checksum = "|"',
    '"request_id": "|",',
    "ETag: |",
    "cache_key = '|'",
    "public key: |",
]
_EXAMPLE_TEMPLATES = [
    'example token = "|"',
    "dummy password: |",
    "key = '|'  # fake, replace it",
]
_KEYWORD_TEMPLATES = [
    "here is the key: |",
    "my secret: |",
    "sorted(rows, key=|)",
    "token = |",
]
_PROSE_TEMPLATES = ["|", "(|)", "|."]
_URL_TEMPLATES = [
    "https://host.invalid/files/|/view",
    "www.host.invalid/|",
    "https://host.invalid/watch?list=|",
    'src="data:image/png;base64,|"',
]

_PATHS = ["", "", "web", "crawl/news", "src/client.py", ".env", "deploy/config.yaml"]
_TEST_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "spec/fixtures/db.yml",
]
_WORDS = (
    "autumn basket candle dragon evening falcon garden harbour island jungle kitten lantern meadow "
    "nothing orange pepper quiet river summer tiger under violet winter yellow"
).split()

# One (is_secret, value formats, context templates, paths) tuple per finding type.
_FINDING_SPECS = [
    (
        True,
        _PROVIDER_TOKENS,
        _SECRET_TEMPLATES
        + _IDENTIFIER_TEMPLATES
        + 3 * _PROSE_TEMPLATES
        + _URL_TEMPLATES[:3],
        _PATHS + _TEST_PATHS,
    ),
    (True, _DIGESTS, _SECRET_TEMPLATES, _PATHS + _TEST_PATHS),
    (
        True,
        _DIGESTS + _RANDOM_TOKENS,
        _SECRET_TEMPLATES + _PASSWORD_TEMPLATES,
        _PATHS + _TEST_PATHS,
    ),
    (True, _RANDOM_TOKENS, _SECRET_TEMPLATES, _PATHS),
    (True, _PASSWORDS, _PASSWORD_TEMPLATES, _PATHS),
    (True, _PASSWORDS + 3 * _PASSPHRASES, _QUOTED_PASSWORD_TEMPLATES, _PATHS),
    (
        False,
        _MESSAGES,
        _QUOTED_PASSWORD_TEMPLATES + _SECRET_TEMPLATES[:2],
        _PATHS + _TEST_PATHS,
    ),
    (
        False,
        _DIGESTS + 2 * _RANDOM_TOKENS,
        _URL_TEMPLATES + _PROSE_TEMPLATES,
        _PATHS + _TEST_PATHS,
    ),
    (False, _PASSWORDS, _PASSWORD_TEMPLATES, _TEST_PATHS),
    (False, _DIGESTS + _RANDOM_TOKENS, _IDENTIFIER_TEMPLATES, _PATHS + _TEST_PATHS),
    (
        False,
        _DIGESTS + _PASSWORDS,
        _EXAMPLE_TEMPLATES + _PROSE_TEMPLATES,
        _PATHS + _TEST_PATHS,
    ),
    (
        False,
        _PLACEHOLDERS,
        _SECRET_TEMPLATES + _PASSWORD_TEMPLATES + _PROSE_TEMPLATES,
        _PATHS + _TEST_PATHS,
    ),
    (False, _PLAIN_WORDS, _KEYWORD_TEMPLATES, _PATHS + _TEST_PATHS),
    (
        False,
        _BENIGN_VALUES,
        _IDENTIFIER_TEMPLATES + 4 * _PROSE_TEMPLATES + _URL_TEMPLATES[:2],
        _PATHS + _TEST_PATHS,
    ),
]


def _random_index(salt: str, size: int) -> Column:
    return pmod(xxhash64("id", lit(salt)), lit(size)).cast("int")


def _random_choice(salt: str, choices: list[str]) -> Column:
    return split(lit("\t".join(choices)), "\t")[_random_index(salt, len(choices))]


def generate_starter_findings(
    spark: SparkSession, count: int = 6000, start_id: int = 0
) -> DataFrame:
    """Generate findings for ``train_secret_filter``. Different row ids give different values."""
    digest = sha2(col("id").cast("string"), 512)
    encoded = left(base64(unhex(digest)), lit(64))
    base_df = spark.range(start_id, start_id + count).withColumns(
        {
            "hex": digest,
            "base64": encoded,
            "mixed": translate(encoded, "+/", "Zq"),
            "digits": translate(digest, "abcdef", ""),
            "word": _random_choice("word", _WORDS),
            "other": _random_choice("other", _WORDS),
            "n": _random_index("n", 16),
        }
    )
    all_formats = sorted(
        {fmt for _, formats, _, _ in _FINDING_SPECS for fmt in formats}
    )
    spec_structs = [
        struct(
            lit(is_secret).alias("is_secret"),
            _random_choice("shape", [str(all_formats.index(fmt)) for fmt in formats])
            .cast("int")
            .alias("shape"),
            split(_random_choice("around", templates), "[|]").alias("around"),
            _random_choice("path", paths).alias("path"),
        )
        for is_secret, formats, templates, paths in _FINDING_SPECS
    ]
    with_spec = base_df.select(
        "*",
        inline(array(array(*spec_structs)[_random_index("kind", len(_FINDING_SPECS))])),
    )
    prefix_words, suffix_words = (
        [_random_choice(f"{side} {n}", _WORDS) for n in range(3)] for side in "<>"
    )
    return with_spec.select(
        expr(f"elt(shape + 1, {', '.join(all_formats)})").alias("value"),
        concat_ws(" ", *prefix_words, col("around")[0]).alias("before"),
        concat_ws(" ", col("around")[1], *suffix_words).alias("after"),
        "path",
        "is_secret",
    )

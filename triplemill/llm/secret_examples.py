"""Synthetic labelled findings to bootstrap the secret scanner until enough real ones are reviewed.

Each example pairs a typical context with a hash-generated value. None is a real credential.
"""

from __future__ import annotations

from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PATHS = (
    "",
    "",
    "web",
    "notes.txt",
    "src/client.py",
    ".env",
    "config/prod.yaml",
    "deploy.sh",
)
_SAMPLE_PATHS = ("tests/test_login.py", "fixtures/users.json", "examples/demo.js")
_SECRET_NAMES = (
    "password",
    "db_passwd",
    "token",
    "auth_token",
    "api_key",
    "client_secret",
    "SECRET_KEY",
)
_ASSIGNMENT_OPERATORS = ("=", "=", ' = "', ": ", '": "', " = '")
_PROSE = (
    "",
    "\n",
    " and then ",
    " see the notes on ",
    " it was in ",
    " und die ",
    " pour les ",
)
_PROVIDER_PREFIXES = ("ghp_", "glpat-", "xoxb-", "sk_live_", "AIza", "hf_", "npm_")
_BENIGN_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum = ",
    "request id ",
    "etag: ",
    'integrity "',
    "uuid ",
)
_PLACEHOLDERS = (
    "changeme",
    "your_api_key_here",
    "YOUR_ACCESS_TOKEN",
    "<password>",
    "${DB_PASSWORD}",
    "{{secret_key}}",
    "xxxxxxxxxxxxxxxx",
    "********",
    "REDACTED",
    "os.environ",
    "config.password",
    "self.token",
    "required",
)
_MESSAGES = (
    "Enter your password",
    "your secret key here",
    "The token has expired",
    "Password must not be empty",
    "replace this value",
    "<insert access token>",
)
_PHRASE_WORDS = (
    "amber",
    "walrus",
    "pencil",
    "orbit",
    "meadow",
    "violin",
    "copper",
    "tulip",
    "fog",
)
_URL_PREFIXES = ("https://media.", "http://www.shop.", "https://docs.", "www.")
_URL_PATHS = ("example/v/", "example/share/", "example/d/", "example/photos/album/")
_NAME_PARTS = (
    "User",
    "Request",
    "Handler",
    "Service",
    "Default",
    "Manager",
    "Window",
    "Parser",
)


def generate_seed_findings(
    spark: SparkSession, rows_per_template: int = 120
) -> DataFrame:
    """Generate deterministic training rows of ``path, before, candidate, after, is_secret``."""
    hex_chars = digits + "abcdef"
    alnum = ascii_letters + digits
    prose = _random_choice(_PROSE)
    path = _random_choice(_PATHS)
    assignment = F.concat(
        prose, _random_choice(_SECRET_NAMES), _random_choice(_ASSIGNMENT_OPERATORS)
    )
    aws_key = F.concat(
        _random_choice(("AKIA", "ASIA")),
        _random_string(ascii_uppercase + "234567", 16, 16),
    )
    pem_block = F.format_string(
        "-----BEGIN %1$s-----\n%2$s\n-----END %1$s-----",
        _random_choice(("PRIVATE KEY", "RSA PRIVATE KEY")),
        _random_string(alnum + "+/", 40, 400),
    )
    identifier = F.concat(
        F.lit("get"), *(_random_choice(_NAME_PARTS, draw) for draw in range(4))
    )
    weak_password = F.concat(
        _random_choice(_NAME_PARTS),
        _random_string(digits, 2, 4),
        _random_string("!#", 0, 1),
    )
    words = [_random_choice(_PHRASE_WORDS, draw) for draw in range(4)]
    passphrase = F.concat(F.concat_ws(" ", *words), _random_string(digits, 0, 2))
    quoted_assignment = F.concat(
        prose,
        _random_choice(_SECRET_NAMES),
        _random_choice(('="', ' = "', '": "', " = '")),
    )
    url_prefix = F.concat(prose, _random_choice(_URL_PREFIXES))
    page_url = F.concat(url_prefix, _random_choice(_URL_PATHS))
    templates = [
        (True, path, assignment, _random_string(hex_chars, 8, 24)),
        (True, path, assignment, _random_string(hex_chars, 24, 64)),
        (True, path, assignment, _random_string(alnum, 8, 48)),
        (True, path, assignment, _random_string(alnum + "!#%+/", 8, 40)),
        (True, path, assignment, weak_password),
        (True, path, F.lit("postgres://app:"), _random_string(alnum, 8, 24)),
        (
            True,
            path,
            F.lit("Authorization: Bearer "),
            _random_string(alnum + "-_", 24, 80),
        ),
        (True, path, assignment, _random_string(alnum + "&;,.", 10, 24)),
        (True, path, quoted_assignment, passphrase),
        (
            True,
            path,
            F.concat(page_url, _random_choice(("?token=", "?api_key="))),
            _random_string(alnum, 12, 40),
        ),
        (True, path, prose, pem_block),
        (True, path, prose, F.substring_index(pem_block, "\n", 2)),
        (True, _random_choice(_PATHS + _SAMPLE_PATHS), prose, aws_key),
        (True, path, prose, F.translate(aws_key, "234567", "QWXJKZ")),
        (
            True,
            path,
            prose,
            F.concat(_random_choice(_PROVIDER_PREFIXES), _random_string(alnum, 20, 40)),
        ),
        (False, path, assignment, _random_choice(_PLACEHOLDERS)),
        (False, path, assignment, identifier),
        (False, path, quoted_assignment, _random_choice(_MESSAGES)),
        (
            False,
            path,
            url_prefix,
            F.concat(_random_choice(_URL_PATHS), _random_string(alnum + "-_", 10, 44)),
        ),
        (
            False,
            path,
            F.concat(page_url, _random_choice(("?v=", "?ref=", "#"))),
            _random_string(alnum, 16, 32),
        ),
        (False, _random_choice(_SAMPLE_PATHS), assignment, weak_password),
        (False, path, F.lit("postgres://user:"), _random_choice(_PLACEHOLDERS)),
        (
            False,
            path,
            prose,
            F.concat(
                _random_choice((*_PROVIDER_PREFIXES, "AKIA")),
                _random_string("X", 16, 36),
            ),
        ),
        (
            False,
            path,
            F.concat(prose, _random_choice(_BENIGN_PREFIXES)),
            _random_string(hex_chars, 32, 64),
        ),
        (
            False,
            path,
            F.concat(prose, _random_choice(_BENIGN_PREFIXES)),
            _random_string(alnum + "+/", 22, 88),
        ),
        (False, path, prose, _random_string(hex_chars + "-", 20, 64)),
        (False, path, prose, _random_string(digits, 16, 24)),
        (False, path, prose, _random_string(ascii_uppercase, 16, 32)),
        (False, path, prose, F.upper(F.regexp_replace(identifier, "(?=[A-Z])", "_"))),
        (False, path, prose, identifier),
        (
            False,
            path,
            prose,
            F.concat(F.lit("com/blog/"), _random_string(digits + "/", 7, 12)),
        ),
    ]
    column_names = "is_secret", "path", "before", "candidate"
    rows = (
        F.struct(*map(Column.alias, map(F.lit, template), column_names))
        for template in templates
    )
    sample_ids = spark.range(rows_per_template, numPartitions=1)
    return sample_ids.select(
        F.inline(F.array(*rows)), _random_choice(_PROSE, draw=1).alias("after")
    )


def _random_index(n_choices: int, *seeds: Column | int | str) -> Column:
    return F.pmod(F.hash("id", *map(F.lit, seeds)), F.lit(n_choices))


def _random_choice(choices: tuple[str, ...], draw: int = 0) -> Column:
    return F.get(F.lit(list(choices)), _random_index(len(choices), choices[-1], draw))


def _random_string(alphabet: str, min_length: int, max_length: int) -> Column:
    length = min_length + _random_index(
        max_length - min_length + 1, alphabet, max_length
    )

    def pick_char(_: Column, index: Column) -> Column:
        return F.substring(
            F.lit(alphabet), _random_index(len(alphabet), max_length, index) + 1, 1
        )

    return F.array_join(F.transform(F.array_repeat(F.lit(0), length), pick_char), "")

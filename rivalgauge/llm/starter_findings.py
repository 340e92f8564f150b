"""Synthetic findings to bootstrap a secret scanner, for teams without their own labelled data.

Every value is randomly generated to resemble a common credential or false positive. None is real.
"""

import random
from collections.abc import Iterable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from rivalgauge.llm.secret_scan import KEY_PREFIXES, MASK
from rivalgauge.sources.tables import local_table

SCHEMA = "value string, before string, after string, path string, is_secret boolean"

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits

# Variable names, context templates (`|` marks the value) and file paths for generated findings.
_PASSWORD_NAMES = "password passwd pwd db_password DB_PASS passphrase secret".split()
_SECRET_NAMES = """
    access_token api_key apiKey API_KEY auth_token client_secret credentials key private_key secret
    SECRET_KEY secret_access_key token token x-api-key""".split()
_NON_SECRET_NAMES = """
    build cache_key_hash checksum commit digest ETag fingerprint hash id integrity md5 order_id
    request_id revision serial sha1 sha256 trace_id uuid version""".split()
_TEMPLATES = (
    '{} = "|"',
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "{} = '|'",
    "export {}=|",
    "?{}=|&",
)
_CODE_TEMPLATES = (
    'set_{}("|")',
    "define('{}', '|');",
    "<{0}>|</{0}>",
    '{}: str = "|"',
    "--{} |",
)
_PROSE_TEMPLATES = ("{} |", "the {} is |.")
_QUOTED_TEMPLATES = tuple(
    template
    for template in _TEMPLATES + _CODE_TEMPLATES
    if '"|"' in template or "'|'" in template
)
_STOP_WORDS = "a an and be for in is not of or the to".split()
_PATHS = ("", "", "", "", "web", "src/app.py", "notes.txt")
_PRODUCTION_PATHS = (".env", "config/production.yml", "deploy/settings.py")
_SAMPLE_PATHS = ("README.md", "docs/setup.md", "tests/fixtures.py", "package-lock.json")


class _FindingGenerator:
    def __init__(self, dictionary: Iterable[str], seed: int) -> None:
        self._chance = random.Random(seed)
        self._dictionary = sorted(dictionary)
        self._pick = self._chance.choice

    def finding(self, is_secret: bool) -> dict:
        value, context = self._secret() if is_secret else self._look_alike()
        before, after = context.split("|")
        likely_paths, unlikely_paths = (_PRODUCTION_PATHS, _SAMPLE_PATHS)[
            :: 1 if is_secret else -1
        ]
        return {
            "value": value,
            "before": f"{self._prose()} {before}",
            "after": f"{after} {self._prose()}",
            "path": self._pick([*_PATHS, *likely_paths, self._pick(unlikely_paths)]),
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, str]:
        body = "\n".join(
            self._drawn(_ALPHANUMERIC + "+/", 64) for _ in range(self._pick([1, 6]))
        )
        pem_key = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
        return self._pick(
            [
                (self._random_value(), self._named(_SECRET_NAMES, _TEMPLATES)),
                (
                    self._random_value(),
                    self._named(_SECRET_NAMES, _TEMPLATES + _PROSE_TEMPLATES),
                ),
                self._pick(
                    [
                        (self._random_value(), "Authorization: Bearer |"),
                        self._signed_url(),
                    ]
                ),
                (self._service_key(), "|"),
                (
                    self._service_key(),
                    self._named([*_SECRET_NAMES, "access_key_id"] * 2, _TEMPLATES),
                ),
                (self._password(), self._named(_PASSWORD_NAMES, _TEMPLATES)),
                (
                    self._password(),
                    self._named(_PASSWORD_NAMES, _CODE_TEMPLATES + _PROSE_TEMPLATES),
                ),
                self._pick([*[(self._password(), self._login())] * 2, (pem_key, "|")]),
                (self._passphrase(), self._named(_PASSWORD_NAMES, _QUOTED_TEMPLATES)),
            ]
        )

    def _look_alike(self) -> tuple[str, str]:
        return self._pick(
            [
                (self._random_value(), self._named(_NON_SECRET_NAMES, _TEMPLATES)),
                (
                    self._random_value(),
                    self._named(_NON_SECRET_NAMES, _PROSE_TEMPLATES),
                ),
                (
                    self._random_value(),
                    self._named(["public_key", "pubKey"], _TEMPLATES),
                ),
                (self._placeholder(), self._named(_PASSWORD_NAMES, _CODE_TEMPLATES)),
                (
                    self._sentence(),
                    self._named(_SECRET_NAMES + _PASSWORD_NAMES * 2, _QUOTED_TEMPLATES),
                ),
                (self._checksum(), "|"),
                (
                    self._drawn(digits, 6, 7, 9),
                    self._named(["max_token", "row_key"], _TEMPLATES),
                ),
                (
                    self._random_value(),
                    self._pick(["image/png;base64,|", "cdn.example/|.js"]),
                ),
                (self._identifier(), "|"),
                (
                    self._identifier(),
                    self._named(_SECRET_NAMES + _NON_SECRET_NAMES, _TEMPLATES),
                ),
                (
                    self._placeholder(),
                    self._named(_SECRET_NAMES + _PASSWORD_NAMES, _TEMPLATES),
                ),
                (
                    self._placeholder(),
                    self._pick(["|", "Authorization: Bearer |", self._login()]),
                ),
            ]
        )

    def _drawn(self, alphabet: str, *lengths: int) -> str:
        return "".join(self._chance.choices(alphabet, k=self._pick(lengths)))

    def _some_words(self, min_words: int, max_words: int) -> list[str]:
        return self._chance.choices(
            self._dictionary, k=self._chance.randint(min_words, max_words)
        )

    def _prose(self) -> str:
        """Generate filler text around a finding, occasionally including an unrelated keyword."""
        words = self._some_words(0, 6)
        if len(words) > 4 and self._chance.random() < 0.3:
            words[0] = self._pick(_SECRET_NAMES + _NON_SECRET_NAMES)
        return " ".join(words)

    def _named(self, names: list[str], templates: tuple[str, ...]) -> str:
        return self._pick(templates).format(self._pick(names))

    def _login(self) -> str:
        templates = "postgres://{}:|@db.example", "curl -u {}:|", "curl --user '{}:|'"
        return self._pick(templates).format(self._pick(self._dictionary))

    def _signed_url(self) -> tuple[str, str]:
        value = quote(self._drawn(_ALPHANUMERIC + "+/", 27, 43) + "=", safe="")
        return (
            value,
            f"https://files.example/a?expires=1&{self._pick(['sig', 'Signature'])}=|",
        )

    def _checksum(self) -> str:
        uuid = "-".join(self._drawn(_HEX, length) for length in (8, 4, 4, 4, 12))
        return self._pick([uuid, *[self._drawn(_HEX, 16, 24, 32, 40, 40, 64)] * 3])

    def _random_value(self) -> str:
        alphabet = self._pick([_ALPHANUMERIC + extra for extra in ("", "+/", "-_")])
        alphabet = self._pick([alphabet, alphabet, ascii_lowercase + digits])
        token = self._drawn(alphabet, 16, 20, 24, 32, 40, 43, 64, 86) + self._pick(
            ["", "", "="]
        )
        return self._pick([token, self._checksum()])

    def _service_key(self) -> str:
        prefix = self._pick(KEY_PREFIXES)
        if prefix.isupper():
            return prefix + self._drawn(ascii_uppercase + "234567", 16)
        parts = (
            self._drawn(_ALPHANUMERIC, 20, 24, 36, 48)
            for _ in range(1 + 2 * (prefix == "eyJ"))
        )
        return prefix + ".".join(parts)

    def _password(self) -> str:
        word = self._pick(self._dictionary)
        word_based = (
            self._pick([word, word.title()])
            + self._drawn(digits, 1, 2, 4)
            + self._pick("!#9")
        )
        leetspeak = self._pick(self._dictionary).translate(
            str.maketrans("aeio", "4310")
        )
        random_chars = self._drawn(_ALPHANUMERIC + "!#$%*,;&:@", 8, 10, 12, 16, 20)
        return self._pick(
            [word_based, random_chars, leetspeak + self._pick(",;&.:_-@") + word_based]
        )

    def _passphrase(self) -> str:
        suffix = (
            self._pick(["", " ", " "])
            + self._drawn(digits, 0, 1, 2)
            + self._pick(["", "!"])
        )
        return (self._pick("  -").join(self._some_words(3, 5)) + suffix).strip()

    def _sentence(self) -> str:
        """Generate a UI label or message like those in a localization file."""
        words = self._some_words(1, 4) + self._chance.choices(
            _STOP_WORDS, k=self._pick([0, 1, 2])
        )
        words.append(self._pick(["password", "key", "token", *self._some_words(2, 2)]))
        self._chance.shuffle(words)
        return " ".join(words).capitalize() + self._pick(["", ".", "?", ":"])

    def _identifier(self) -> str:
        words = self._some_words(3, 5)
        number = self._drawn(digits, 0, 1, 2, 4)
        camel = "".join(map(str.title, words))
        joined = self._pick("_-/").join(words)
        return (
            self._pick([camel, camel[0].lower() + camel[1:], joined, joined.upper()])
            + number
        )

    def _placeholder(self) -> str:
        name = self._pick(_SECRET_NAMES + _PASSWORD_NAMES)
        prefix = self._pick(KEY_PREFIXES)
        filler = self._pick(["x", "X", "0", "*", digits, ascii_lowercase, _HEX]) * 40
        return self._pick(
            [
                self._pick([f"your_{name}_here", f"YOUR_{name.upper()}", f"<{name}>"]),
                self._pick(
                    [f"${{{name.upper()}}}", f"${name.upper()}", f"{{{{{name}}}}}"]
                ),
                self._pick(
                    [f"get_{name}()", f"settings.{name}", "os.environ[", "os.getenv("]
                ),
                self._pick(["changeme", "placeholder", "REPLACE_ME", MASK]),
                self._pick([str.lower, str.title])(self._pick(self._dictionary)),
                self._pick(["", prefix]) + filler[: self._pick([8, 16, 32, 40])],
                prefix + self._drawn(ascii_uppercase + digits, 9) + "EXAMPLE",
            ]
        )


def generate_starter_findings(
    spark: SparkSession, dictionary: Iterable[str], count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate synthetic findings for `fit_scanner`, alternating secrets and non-secrets."""
    generator = _FindingGenerator(dictionary, seed)
    return local_table(
        spark, [generator.finding(index % 2 == 0) for index in range(count)], SCHEMA
    )

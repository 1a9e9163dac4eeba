"""Synthetic texts with labelled credentials, used to train the default secret tagger.

Real secrets cannot be shipped, so these are random strings in publicly documented formats. They are embedded in
generated prose and config lines, alongside hard negatives such as hashes, addresses, identifiers and placeholders.
"""

import uuid
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

ALPHANUMERIC = ascii_letters + digits
BASE64 = ALPHANUMERIC + "+/"
URL_SAFE = ALPHANUMERIC + "-_"
HEX = digits + "abcdef"
# Key formats with a known prefix: (prefix, alphabet, min length, max length). Lengths exclude the prefix.
KEY_FORMATS = (
    ("ghp_", ALPHANUMERIC, 36, 36),
    ("gho_", ALPHANUMERIC, 36, 36),
    ("ghs_", ALPHANUMERIC, 36, 36),
    ("glpat-", URL_SAFE, 20, 20),
    ("hf_", ascii_letters, 34, 34),
    ("npm_", ALPHANUMERIC, 36, 36),
    ("pypi-", URL_SAFE, 50, 70),
    ("sk-", ALPHANUMERIC, 32, 48),
    ("sk_live_", ALPHANUMERIC, 24, 34),
    ("sk_test_", ALPHANUMERIC, 24, 34),
    ("rk_live_", ALPHANUMERIC, 24, 34),
    ("SG.", URL_SAFE, 43, 66),
    ("AIza", URL_SAFE, 35, 35),
    ("AKIA", ascii_uppercase + digits, 16, 16),
    ("ASIA", ascii_uppercase + digits, 16, 16),
)
SECRET_NAMES = """password passwd pwd pass passphrase secret token apikey api_key api-key auth credential credentials
    db_password client_secret access_token auth_token private_key secret_key secret_access_key""".split()
NON_SECRET_NAMES = "id uuid user commit checksum etag hash md5 sha1 sha256 version build order request_id".split()
PLACEHOLDERS = "null None true false ******** xxxx ... <password> ${TOKEN} [SECRET] [REDACTED] getenv() 0".split()
ASSIGNMENT_TEMPLATES = (
    '{}="{}"',
    "{}={}",
    '{} = "{}"',
    "{} = '{}';",
    "{} = {}",
    "{}: {}",
    '"{}": "{}",',
    "{} => '{}'",
)
MENTION_TEMPLATES = ("{} is {}", "{} {}", "--{} {}")
SYLLABLES = [
    first + second
    for first in ["", *"bcdfghlmnprstvw", "th", "sch", "st"]
    for second in "aaeeeiioouéäñ"
]
# Sentinel that delimits each secret while an example is being generated.
SPAN_MARKER = "\0"


class Example(NamedTuple):
    """A text and its secret spans, as (start, end) code point offsets."""

    text: str
    spans: list[tuple[int, int]]


def generate_synthetic_examples(count: int = 4000, seed: int = 0) -> list[Example]:
    """Generate examples deterministically from `seed`. About half of them contain a secret."""
    generator, examples = _ExampleGenerator(seed), []
    for _ in range(count):
        text, spans = "", []
        for index, part in enumerate(generator.passage().split(SPAN_MARKER)):
            if index % 2:
                spans.append((len(text), len(text) + len(part)))
            text += part
        examples.append(Example(text, spans))
    return examples


class _ExampleGenerator(Random):
    """Random generator for synthetic passages and their components."""

    def passage(self) -> str:
        generators = self.choices(
            (self.secret_line, self.harmless_line, self.prose),
            (2, 4, 3),
            k=self.randint(1, 5),
        )
        return self.choice("  \n").join(generate() for generate in generators)

    def characters(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def word(self) -> str:
        return "".join(
            self.choices(SYLLABLES, k=self.choice((1, 1, 2, 2, 3, 3, 4, 6, 10)))
        )

    def prose(self) -> str:
        """Generate text with no secrets, occasionally with upper case, punctuation noise or credential keywords."""
        words = [self.word() for _ in range(self.randint(1, 9))]
        if self.random() < 0.3:
            words.insert(
                self.randrange(len(words)),
                self.choice([*SECRET_NAMES, "key", "basic", "bearer"]),
            )
        case_transforms = self.choice(
            ((str.lower,) * 5 + (str.title,),) * 4 + ((str.upper,),)
        )
        noise_length = self.choice((0, 0, 0, 1, 2, 3))
        suffixes = ("", "", "", "", "", "", ".", ",", ":", " |")
        formatted_words = [
            self.choice(case_transforms)(word) + self.choice(suffixes) for word in words
        ]
        return " ".join(
            word + self.choice(punctuation) * noise_length for word in formatted_words
        )

    def prefixed_key(self) -> str:
        prefix, alphabet, min_length, max_length = self.choice(KEY_FORMATS)
        jwt = ".".join(
            start + self.characters(URL_SAFE, 20, 60) for start in ("eyJ", "eyJ", "")
        )
        numeric_ids = [self.characters(digits, 10, 13) for _ in range(2)]
        slack_key = "-".join(
            [
                self.choice(("xoxb", "xoxp")),
                *numeric_ids,
                self.characters(ALPHANUMERIC, 24),
            ]
        )
        return self.choices(
            (
                prefix + self.characters(alphabet, min_length, max_length),
                jwt,
                slack_key,
            ),
            (10, 1, 1),
        )[0]

    def bare_secret(self) -> str:
        password = self.characters(ascii_lowercase, 4, 9) + self.choice(
            ("", "", "!", "#", "_", "$", "-")
        )
        return self.choice(
            (
                self.characters(ALPHANUMERIC, 8, 48),
                self.characters(BASE64, 20, 60) + self.choice(("", "=", "==")),
                self.characters(self.choice((HEX, HEX.upper())), 16, 64),
                self.choice((str.lower, str.title))(password)
                + self.characters(digits, 1, 4),
                self.characters(ALPHANUMERIC + "!#$%*_-", 9, 18)
                + self.choice(ALPHANUMERIC),
                self.prefixed_key(),
            )
        )

    def secret_line(self) -> str:
        secret = f"{SPAN_MARKER}{self.bare_secret()}{SPAN_MARKER}"
        name = self.choice((str.lower, str.upper))(self.choice(SECRET_NAMES))
        pem_body = "\n".join(
            f"{SPAN_MARKER}{self.characters(BASE64, 64)}{SPAN_MARKER}"
            for _ in range(self.randint(1, 3))
        )
        userinfo = f"{self.word()}:{SPAN_MARKER}{self.characters(ALPHANUMERIC, 8, 20)}{SPAN_MARKER}"
        line_weights = {
            self.choice(ASSIGNMENT_TEMPLATES + MENTION_TEMPLATES).format(
                name, secret
            ): 10,
            f"{SPAN_MARKER}{self.prefixed_key()}{SPAN_MARKER}{self.choice(('', '', '.', ','))}": 5,
            f"Authorization: {self.choice(('Bearer', 'Basic'))} {secret}": 2,
            f"{self.choice(('postgres', 'mysql', 'redis', 'https'))}://{userinfo}@{self.word()}.example/{self.word()}": 2,
            f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----": 1,
        }
        return self.choices(list(line_weights), list(line_weights.values()))[0]

    def look_alike(self) -> str:
        def generate_digits(*lengths: int) -> list[str]:
            return [self.characters(digits, length) for length in lengths]

        first, second = self.word(), self.word()
        generators = (
            lambda: self.characters(HEX, self.choice((7, 12, 16, 32, 40, 64))),
            lambda: str(uuid.UUID(int=self.getrandbits(128))),
            lambda: self.characters(digits, 1, 19),
            lambda: self.choice(".-/:").join(
                generate_digits(*self.choices((1, 2, 3, 4), k=self.randint(2, 4)))
            ),
            lambda: "+{} ({}) {}-{}".format(*generate_digits(1, 3, 3, 4)),
            lambda: f"{first}{self.choice('._')}{self.randrange(99)}@{second}{self.randrange(9)}.example.com",
            lambda: "https://www.{}.org/{}/{}?id={}&{}={}".format(
                first, second, *generate_digits(4, 3), first, second
            ),
            lambda: first
            + second.title()
            + self.word().title()
            + self.choice(("", "", "2", "64", "()")),
            lambda: self.choice("_-./").join(
                [first, second, self.choice((self.word(), "v2", "2024"))]
            ),
            lambda: self.characters(ascii_uppercase, 1, 4)
            + self.choice(("", "-"))
            + self.characters(digits, 1, 9),
            lambda: self.characters(ascii_lowercase, 0, 2)
            + first[:8].title()
            + self.characters(digits, 1, 4),
            lambda: self.choice("_-").join(
                first[: self.randrange(4)] + number for number in generate_digits(2, 2)
            ),
            lambda: self.characters(ALPHANUMERIC, 2, 6),
        )
        return self.choice(generators)()

    def harmless_line(self) -> str:
        name = self.choice((self.choice(NON_SECRET_NAMES), self.word()))
        lines = (
            self.look_alike()
            + self.choice(
                ("", ".", ",", self.choice(punctuation) * self.randint(1, 3))
            ),
            self.choice(ASSIGNMENT_TEMPLATES + MENTION_TEMPLATES).format(
                name, self.choice((self.look_alike, self.word))()
            ),
            self.choice(ASSIGNMENT_TEMPLATES).format(
                self.choice(SECRET_NAMES), self.choice(PLACEHOLDERS)
            ),
        )
        return self.choices(lines, (6, 4, 1))[0]

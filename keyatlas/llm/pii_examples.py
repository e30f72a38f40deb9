"""A small synthetic training set to bootstrap the PII tagger. All names, numbers and secrets are randomly generated.

Add annotated sentences from your own corpus to improve the tagger.
"""

import random
import re
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyatlas.llm.pii_patterns import passes_luhn
from keyatlas.operators.frames import literal_frame

# Each placeholder is filled by the generator method of the same name. A trailing "!" labels it as PII of that kind.
SENTENCE_TEMPLATES = (
    "{email!}",
    "Write to {email!} for details.",
    "Contact: {name!} <{email!}>",
    "E-Mail: {email!}",
    "{ip!}",
    "Login from {ip!} at {time}",
    "The host {ip!} is down.",
    "client={ip!}",
    "{card!}",
    "Paid by card {card!} on {date}.",
    "Card number: {card!}",
    "{card!} {card!}",
    "{phone!}",
    "Call {phone!} before {time}.",
    "Tel. {phone!}",
    "Phone: {phone!}",
    "{phone!} {ip!}",
    "SSN {ssn!}",
    "The social security number is {ssn!}.",
    "{ssn!}",
    'token = "{secret!}"',
    "api_key={secret!}",
    '"secret": "{secret!}",',
    "Authorization: Bearer {secret!}",
    "password: {secret!}",
    "ACCESS_TOKEN='{secret!}'",
    'key = "{secret!}"',
    "My name is {name!}.",
    "Dear {title} {name!},",
    "Ask {title} {name!} about it.",
    "Signed by {name!}",
    "Best regards, {name!}",
    "Name: {name!}",
    "Author: {name!}",
    "Version {version} came out on {date}.",
    "It costs {number} in {number} shops.",
    "{number}",
    "{date} {time}",
    "See pages {number}-{number} and section {version}.",
    "commit {checksum}",
    "sha256: {checksum}",
    "{url}",
    "The token is not valid.",
    "Choose a new password at once.",
    "This is {heading}.",
    "Made by the {heading}",
    "Provided under the {heading}, Version {version}.",
    "{heading}",
    "The name of the key is secret.",
    "Rows {number} {number} {number} ({number})",
    "Read {url} first.",
    'title = "{heading}"',
    "{heading} {version}.",
)
_LETTERS = "aaaeeeeiioouu" * 2 + "bcdfghhkllmnnnprrssttvwyz" * 2 + "äéñö"
_FUNCTION_WORDS = (
    "a",
    "and",
    "as",
    "at",
    "be",
    "by",
    "for",
    "from",
    "in",
    "is",
    "it",
    "of",
    "on",
    "the",
    "to",
)


class _FakeValueGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def _one(self, *factories: Callable[[], str]) -> str:
        return self.random.choice(factories)()

    def _characters(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.random.choices(alphabet, k=self.random.choice(lengths)))

    def _digits(self, *formats: str) -> str:
        return re.sub(
            "#",
            lambda _: self.random.choice(string.digits),
            self.random.choice(formats),
        )

    def word(self) -> str:
        return self._characters(
            _LETTERS, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 10, 12, 14, 16, 18, 22, 26
        )

    def _any_word(self) -> str:
        compound = self.random.choice("-/_.'").join([self.word(), self.word()])
        alternatives = [
            self.random.choice(_FUNCTION_WORDS),
            compound,
            self.word() + self.number(),
            self.number(),
        ]
        return self.random.choices([self.word(), *alternatives], [30, 6, 2, 1, 1])[0]

    def prose(self) -> str:
        apply_case = self.random.choice([str, str, str, str.capitalize, str.upper])
        separators = self.random.choices(
            [" ", ", ", ". ", ".\n", "! ", " | ", "* ", ": "],
            [20, 2, 3, 1, 1, 1, 1, 1],
            k=8,
        )
        text = "".join(
            apply_case(self._any_word()) + separator
            for separator in separators[: self.random.randrange(9)]
        )
        return re.sub(r"(?<=[.!]\s)\w", lambda match: match[0].upper(), text)

    def heading(self) -> str:
        return " ".join(
            self.word().capitalize() for _ in range(self.random.randint(1, 6))
        )

    def name(self) -> str:
        parts = (
            self._characters("aeioulmnrst", 3, 4, 5, 6, 7, 9)
            for _ in range(self.random.choice([1, 2, 2, 2, 3]))
        )
        return " ".join(part.capitalize() for part in parts)

    def title(self) -> str:
        return self.random.choice(
            [
                "Mr",
                "Mr.",
                "Mrs",
                "Mrs.",
                "Ms",
                "Ms.",
                "Mx",
                "Dr",
                "Dr.",
                "Herr",
                "Frau",
                "Mme",
            ]
        )

    def email(self) -> str:
        user = self.word() + self._one(
            str, lambda: f".{self.word()}", lambda: self._digits("##", ".##", "_####")
        )
        host = (
            self._one(str, lambda: self._digits("mail.", "mx#."))
            + "example."
            + self.random.choice(["com", "org"])
        )
        at, dot = self.random.choices(
            [("@", "."), (" [at] ", " [dot] "), (" at ", " dot ")], [4, 1, 1]
        )[0]
        return user + at + host.replace(".", dot)

    def ip(self) -> str:
        if self.random.random() < 0.3:
            return ":".join(
                self._characters("0123456789abcdef", 3, 4, 4) for _ in range(8)
            )
        return ".".join(str(self.random.randrange(256)) for _ in range(4))

    def card(self) -> str:
        payload = self._digits(
            "#" * 15,
            "#" * 15,
            "#### #### #### ###",
            "####-####-####-###",
            "3### ###### ####",
        )
        return next(
            payload + check_digit
            for check_digit in string.digits
            if passes_luhn(payload + check_digit)
        )

    def phone(self) -> str:
        return self._digits(
            "+1 (###) 555-####",
            "(###) 555-####",
            "###-555-####",
            "+## ## #### ####",
            "+###########",
            "0### #######",
        )

    def ssn(self) -> str:
        return self._digits("9##-##-####")

    def checksum(self) -> str:
        return self._characters("0123456789abcdef", 32, 40, 64)

    def secret(self) -> str:
        token = self._characters(string.ascii_letters + string.digits, 20, 24, 32, 40)
        return self.random.choice(
            [
                self.checksum(),
                self.checksum(),
                self.checksum().upper(),
                token,
                f"key_{token}",
            ]
        )

    def number(self) -> str:
        return self._digits(
            "#", "##", "###", "####", "#####", "#.##", "##.#", "#######"
        )

    def version(self) -> str:
        return self._digits("#", "#.#", "#.#.#", "v#.##.#")

    def date(self) -> str:
        return self._digits("20##-0#-1#", "1#.0#.20##", "0#/1#/19##", "19##")

    def time(self) -> str:
        return self._digits("1#:3#", "0#:2#:4#")

    def url(self) -> str:
        return f"https://www.example.com/{self.word()}/{self.number()}"


def generate_examples(
    spark: SparkSession, rows_per_sentence: int = 24, seed: int = 0
) -> DataFrame:
    """Generate labelled examples by filling in ``SENTENCE_TEMPLATES`` and surrounding them with random words.

    Returns ``text`` and its ``spans`` (``kind``, ``start``, ``end``).
    """
    generator, rows = _FakeValueGenerator(seed), []
    for template in SENTENCE_TEMPLATES * rows_per_sentence:
        text, spans = generator.prose(), []
        for literal, placeholder, label_marker in re.findall(
            r"([^{]*)(?:\{(\w+)(!?)\})?", template
        ):
            value = getattr(generator, placeholder)() if placeholder else ""
            text += literal + value
            if label_marker:
                spans.append(
                    {
                        "kind": placeholder,
                        "start": len(text) - len(value),
                        "end": len(text),
                    }
                )
        rows.append((f"{text} {generator.prose()}".rstrip(), spans))
    schema = StructType.fromDDL(
        "text string, spans array<struct<kind string, start int, end int>>"
    )
    return literal_frame(spark, rows, schema)

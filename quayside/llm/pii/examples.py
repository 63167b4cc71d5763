"""Generate synthetic annotated documents to train a tagger when no annotated corpus is available.

Each document is random-syllable filler with a few sentences about one fictional person. Sentences
introduce the person's PII, mention it again without a cue, or are hard negatives that resemble PII.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence
from typing import NamedTuple

from quayside.llm.pii.patterns import Span
from quayside.llm.pii.words import CUES

# A placeholder is filled with a word from the cue class of the same name, or a synthetic value.
_INTRODUCTION_TEMPLATES = {
    "family": (
        "{Title}. {family} {prose}.",
        "{Prose} {Title} {family} {prose}.",
        "{Prose} {Title}. {given} {family}, {prose}.",
        "{Greeting} {Title}. {family},\n",
        "My {naming} {copula} {given} {family}.",
        "{Naming}: {given} {family}\n",
        "{Naming} {given} {family} {prose}.",
        "{Prose} {naming} {given} {initial}. {family}.",
        "{Closing},\n{given} {family}\n",
        "{Prose} {listed} {family} {prose}.",
        "{listed} {family} {prose}.",
    ),
    "addressee": (
        "{Prose} {given} {family} {prose} {email}.",
        "{Prose} {email}. {given} {family} {prose}.",
        "{given} {family} {prose}. {Prose} {email} {prose}.",
        "{given} {family} <{email}>\n",
    ),
    "given": (
        "{Greeting} {given},\n",
        "{Greeting} {given} {family}, {prose}.",
        "{Closing}, {given}\n",
        "My {naming} {copula} {given}.",
    ),
    "handle": (
        "{account}: {handle}\n",
        '{Prose} {account} = "{handle}" {prose}.',
        "{Prose} @{handle} {prose}.",
    ),
    "secret": (
        '{Prose} {credential} = "{secret}" {prose}.',
        '{credential} = "{secret}"\n',
        "{Credential}: {secret}\n",
        "{WORD}_{CREDENTIAL}={secret}\n",
    ),
    "key": (
        '{Prose} {credential} = "{key}" {prose}.',
        '"{word}_{credential}": "{key}",\n',
        "{Prose} {credential} {copula} {key}.",
        "{Prose} {Credential} {key} {prose}.",
        "{Prose} {credential}={key} {prose}.",
        '{Prose}. {credential} = "{key}" {Prose}.',
        "{Prose}. {credential}={key} {Topic} {prose}. {Topic} {prose}.",
    ),
    "issued_key": ("{Prose} {issued_key} {prose}.", "{Word} {issued_key} {Prose}."),
    "local_number": (
        "{Numbering}: {local_number}\n",
        "{Prose} {numbering} {local_number} {prose}.",
    ),
    "ending": ("{Prose} {phone} {prose}.", "{Numbering}: {phone}\n"),
}
_MENTION_TEMPLATES = (
    "{Prose} {0} {prose}.",
    "{Prose}, {0} {prose}.",
    "{Prose} {0}.",
    "{Word} {0} {prose}.",
    "{0} {prose}.",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{Prose} {Word} {Word} {prose}.",
    "{Prose} {Word} {prose} {Topic}.",
    "{Prose} {Topic} {prose} {Topic} {Word}.",
    "{Topic} {Topic} {Topic} {Topic} {Word} {Topic} {Topic}.",
    "{WORD} {WORD} {Word} {Word} {Word}, {word} {figure}.{figure}.",
    "{WORD} {WORD}-{WORD} {figure}. {WORD} {WORD}, {WORD}.",
    "{Word} | {word} | {Word} | {figure}\n",
    "{Prose} {digest} {prose} {year}.",
    "{Prose} {digest} {prose} {digest}.",
    "{Prose} {year} {prose} {serial} {prose} {year}-{figure}-{figure}.",
    "{serial} {prose} {word}-{word} {word}'s {word}_{word} {word}{figure}.",
    "{Prose} {word}{Word} {word}.{word}/{word} {prose}.",
    '{word} = "{word}"\n{Word}: {Word} {Word}\n',
    "{Greeting} {Anyone}, {prose}.",
    "{Naming} {Anyone} {prose}.",
    "{Prose} {cue}. {Prose} {cue}.\n",
    "{Prose} {cue} {prose} {copula} {Word}.",
    "{Prose} {cue} {word}. {Prose} {copula}. {Prose}.",
    "{Prose} {cue} {copula} {word}. {Word} {year} {prose} {year}.",
    "{Prose} {cue} {word} {year}, {prose} {cue}. {Word} {figure} {prose}.",
    "{Credential}: {prose}.",
    "{Account}: {prose}.",
    "{Topic} {prose} {topic}.{figure}@{word}.example.",
    "{Prose} {topic} {prose} {topic}@{word}.example. {Topic} {prose}.",
    "{Prose}. {word}.{figure}@{word}.example {Topic} {prose}. {Topic} {prose}.",
    "{Topic} {word}@{word}.example {prose}. {Word}. {Topic} {prose}.",
    "{Topic} {Topic} {topic}@{word}.example {Topic} {Word} {WORD} {TOPIC}.",
    "{Prose}. {Topic} {other_phone} {prose}. {other_phone} {Topic} {prose}.",
    "{Word}. {Word}. {other_phone} {Word}, {WORD} {other_phone} {WORD} {prose}.",
    "A {prose} I {prose}.",
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_KIND_BY_PLACEHOLDER = {
    **dict.fromkeys(("given", "listed", "initial", "family", "addressee"), "name"),
    **dict.fromkeys(("secret", "key", "issued_key"), "secret"),
    **dict.fromkeys(("local_number", "ending"), "number"),
    "handle": "handle",
}


class Example(NamedTuple):
    """A text with character-offset spans for the entity kinds that the tagger learns."""

    text: str
    spans: list[Span]


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    rng = random.Random(seed)
    return [_ExampleGenerator(rng).document() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._common = [self._word() for _ in range(30)]
        given_name = self._word()
        family_name = self._word()
        phone_suffix = self._digits(4)
        alphanumeric = string.ascii_letters + string.digits
        hex_digits = string.hexdigits[:16]
        key_prefix = rng.choice(CUES["key_prefix"].split())
        options = {
            "given": [given_name.title()],
            "listed": CUES["given_name"].title().split(),
            "initial": string.ascii_uppercase,
            "family": [family_name.title()] * 7
            + [f"{family_name}-{self._word()}".title()],
            "addressee": [family_name.title(), f"{given_name} {family_name}".title()],
            "email": [f"{given_name}.{family_name}@{self._word()}.example"],
            "handle": [
                self._word(),
                family_name + self._digits(2),
                f"{self._word()}_{self._word()}",
            ],
            "secret": [
                self._word(),
                self._word() + self._digits(3),
                self._drawn(alphanumeric, 12),
            ],
            "key": [
                self._drawn(hex_digits, 40),
                self._drawn(alphanumeric + "/", 32).strip("/"),
            ],
            "issued_key": [
                key_prefix + rng.choice("_-") + self._drawn(alphanumeric, 36),
                "AKIA" + self._drawn(string.ascii_uppercase, 16),
            ],
            "local_number": [
                self._digits(9),
                f"{self._digits(3)}-{self._digits(3)}-{phone_suffix}",
            ],
            "phone": [
                f"+1 ({self._digits(3)}) 555-{phone_suffix}",
                f"+{self._digits(7)}{phone_suffix}",
            ],
            "ending": [
                phone_suffix,
                f"555-{phone_suffix}",
                self._digits(6) + phone_suffix,
            ],
            "other_phone": [f"+1 ({self._digits(3)}) 555-{self._digits(4)}"],
            "topic": [self._word()],
            "digest": [self._drawn(hex_digits, 40)],
            "figure": [self._digits(1), self._digits(3)],
            "year": [self._digits(4)],
            "serial": [self._digits(10)],
        }
        self._values = {
            placeholder: rng.choice(values) for placeholder, values in options.items()
        }

    def document(self) -> Example:
        rng = self._chance
        templates = rng.choices(_HARD_NEGATIVE_TEMPLATES, k=5)
        for placeholder in rng.choices(
            [*_INTRODUCTION_TEMPLATES, "family"], k=rng.randrange(5)
        ):
            templates.append(rng.choice(_INTRODUCTION_TEMPLATES[placeholder]))
            mentions = rng.choices(_MENTION_TEMPLATES, k=rng.choice((0, 1, 1, 2, 3, 5)))
            templates += [mention.replace("0", placeholder) for mention in mentions]
        rng.shuffle(templates)

        text, spans = "", []
        for template in templates:
            for literal, placeholder, _, _ in string.Formatter().parse(template):
                value = self._filled(placeholder) if placeholder else ""
                text += literal + value
                if placeholder in _KIND_BY_PLACEHOLDER:
                    spans.append(
                        Span(
                            len(text) - len(value),
                            len(text),
                            _KIND_BY_PLACEHOLDER[placeholder],
                        )
                    )
            text += "" if text.endswith("\n") else rng.choice("  \n")
        return Example(text, spans)

    def _filled(self, placeholder: str) -> str:
        """Return a value for the placeholder, matching the capitalization of its name."""
        rng, name = self._chance, placeholder.lower()
        if name == "prose":
            value = " ".join(rng.choices(self._common, k=rng.randint(2, 5)))
        elif name == "cue":
            value = self._filled(rng.choice(list(CUES)[2:-1]))
        elif name in CUES:
            value = rng.choice(CUES[name].split())
        else:
            value = self._word() if name == "word" else self._values[name]
        return (
            value.upper()
            if placeholder.isupper()
            else value.capitalize() if placeholder.istitle() else value
        )

    def _word(self) -> str:
        return self._drawn(_SYLLABLES, self._chance.randint(2, 4))

    def _digits(self, count: int) -> str:
        return self._drawn(string.digits, count)

    def _drawn(self, alphabet: Sequence[str], count: int) -> str:
        return "".join(self._chance.choices(alphabet, k=count))

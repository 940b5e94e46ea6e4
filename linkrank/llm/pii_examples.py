"""Generate synthetic PII examples so that a tagger can be trained without real data.

Values are generated from templates and embedded in filler text, along with hard negatives that
resemble PII. In a template, ``#`` is a digit and a name in braces is a key of ``_FIELD_GENERATORS``.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from random import Random

from linkrank.llm.pii_rules import Span, luhn_sum
from linkrank.llm.pii_segments import SALUTATIONS, TITLES

Example = tuple[str, list[Span]]

# Each entry is (entity type, pipe-delimited prefixes, pipe-delimited value templates).
_PII_TEMPLATES = (
    (
        "mailbox",
        "||email: |write to |contact |<",
        "{word}@{word}.{tld}|{word}.{word}@{word}.{tld}|{word}.##@{word}#.{word}.{tld}"
        "|{word} [at] {word} [dot] {tld}|{word}.{word}(at){word}.{tld}|{word}[at]{word}.{tld}"
        "|{word} at {word} dot {tld}|{word} (at) {word} (dot) {tld}|{word} @ {word}.{tld}"
        "|{word} [AT] {word} [DOT] {tld}|{word} (AT) {word} (DOT) {tld}"
        "|{word} AT {word} DOT {tld}",
    ),
    (
        "host_address",
        "||from |host |IP: ",
        "{octet}.{octet}.{octet}.{octet}|2001:{quad}::{quad}|fe80::{quad}:{quad}:{quad}:{quad}"
        "|2001:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}",
    ),
    (
        "account",
        "|||card |account number: |IBAN ",
        "{card}|{card}|{grouped_card}|DE## #### #### #### #### ##|FR#########################"
        "|ES## #### #### #### #### ####|DE####################",
    ),
    (
        "telephone",
        "|||call |phone: |Tel. |fax |mobile ",
        "(###) ###-####|###-###-####|###.###.####|+# (###) ###-####|+## ## #### ####"
        "|+## ### #######|0# ## ## ## ##|0## #### ####|+###########|1-###-###-####",
    ),
    ("national_id", "||SSN |SSN: |social security number ", "###-##-####"),
    (
        "secret",
        'token = "|token=|api_key=|api_key = "|password: |password=|secret: |Bearer '
        '|SECRET_KEY=\'|"access_token": "|key=',
        "{hex}|{hex}|{key}|{letters}",
    ),
    (
        "secret",
        "password: |password=|passphrase: |passwd: ",
        "{word}{word}|{Word}{word}|{word}##",
    ),
    ("secret", "||key ", "sk-{key}|sk_live_{key}|ghp_{key}|{KEY}|{KEY}"),
    (
        "name",
        "|".join(
            f"{title} " for title in (*TITLES, *(f"{t}." for t in TITLES), *SALUTATIONS)
        ),
        "{Word}|{Word} {Word}|{Word} {Word}|{Word} {Word}-{Word}",
    ),
    (
        "street",
        "||lives at |address: |ship to ",
        "### {Word} {road}|## {Word} {Word} {road}|#### {Word} {road}|## rue {Word}"
        "|Calle {Word} ##",
    ),
)
_NEGATIVE_TEMPLATES = (
    None,
    "|||||on |version |Version |order |page |commit |sha |ISBN |in |about |id=|Section ",
    "#|##|###|19##|20##|#.#|#.#|#.##.#|v#.#.#|20##-0#-1#|##/##/20##|##:##|##:##:##|$#,###.##|##%"
    "|#####|########|##########|###-###|19##-20##|978-#-###-#####-#|#,###,###|{hex}|{quad}|# ###"
    "|{bad_card}|{bad_card}|{bad_card}|{grouped_bad_card}|{octet}.9##.{octet}.3##|{word}#"
    "|{Word} {Word}|{Word} {Word}, #|### {Word}|@{word}|##.####, ##.####|{word}.{tld}/##"
    "|{WORD}-{WORD} #.#|## ## ###|{word} at {word} #|{word} at {word} {word} {word}"
    "|{word} at {word}. {Word}|{Word}. {Word} {word}|{word}{Word}{Word}|{word} dot {word}",
)

_COMMON_WORDS = (
    "the of and to in is a that for on at with de la le et der die und el en".split()
)
_SYLLABLES = "an be ca do el fi ga ho in ju ka lo mé nu or pa re si tü va".split()
_ENDINGS = (
    *[""] * 12,
    ",",
    ",",
    ".",
    ".",
    ";",
    ")",
    "!",
    "!!",
    "***",
    "%%",
    " |",
    "#",
    "&",
    "$",
)
_PLACEHOLDER = re.compile(r"#|\{(\w+)\}")


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield ``count`` synthetic sentences, each with its labelled PII spans."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = _random_filler(rng), []
        for _ in range(rng.randint(1, 2)):
            kind, prefixes, templates = (
                rng.choice(_PII_TEMPLATES)
                if rng.random() < 0.5
                else _NEGATIVE_TEMPLATES
            )
            prefix = rng.choice(prefixes.split("|"))
            value = _fill_template(rng, rng.choice(templates.split("|")))
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            closing_delimiter = {'"': '"', "'": "'", "<": ">"}.get(prefix[-1:], "")
            text += f"{prefix}{value}{closing_delimiter}{rng.choice(_ENDINGS)} {_random_filler(rng)}"
        yield text, spans


def _random_filler(draws: Random) -> str:
    text = ""
    for _ in range(draws.randint(0, 6)):
        word = (
            draws.choice(_COMMON_WORDS) if draws.random() < 0.4 else _random_word(draws)
        )
        if text:
            word = draws.choices([word, word.title(), word.upper()], [12, 3, 1])[0]
        text += word + draws.choice(_ENDINGS) + draws.choices(" \n", [15, 1])[0]
    return text


def _fill_template(draws: Random, template: str) -> str:
    return _PLACEHOLDER.sub(
        lambda match: _FIELD_GENERATORS[match[1] or "digit"](draws), template
    )


def _random_word(draws: Random) -> str:
    return "".join(draws.choices(_SYLLABLES, k=draws.randint(1, 4)))


def _random_card_number(draws: Random, is_valid: bool) -> str:
    payload = _fill_template(draws, "#" * draws.choice([12, 13, 14, 15, 15, 15, 18]))
    checksum_offset = 0 if is_valid else draws.randint(1, 9)
    return f"{payload}{(checksum_offset - luhn_sum(payload + '0')) % 10}"


def _format_digit_groups(draws: Random, digits: str) -> str:
    return draws.choice(" -.").join(re.findall(".{1,4}", digits))


_FIELD_GENERATORS: dict[str, Callable[[Random], str]] = {
    "digit": lambda draws: draws.choice(string.digits),
    "word": _random_word,
    "Word": lambda draws: _random_word(draws).title(),
    "WORD": lambda draws: _random_word(draws).upper(),
    "tld": lambda draws: draws.choice(
        ["com", "org", "net", "edu", "de", "fr", "es", "io"]
    ),
    "road": lambda draws: draws.choice(
        ["Street", "St", "Avenue", "Ave", "Road", "Lane", "Drive"]
    ),
    "octet": lambda draws: str(draws.randrange(256)),
    "quad": lambda draws: f"{draws.getrandbits(16):x}",
    "hex": lambda draws: draws.randbytes(draws.choice([8, 12, 16, 20, 32])).hex(),
    "key": lambda draws: "".join(
        draws.choices(string.ascii_letters + string.digits * 2, k=30)
    ),
    "letters": lambda draws: "".join(
        draws.choices(string.ascii_letters, k=draws.randint(16, 48))
    ),
    "KEY": lambda draws: _fill_template(draws, "{key}")[:19].upper()
    + draws.choice(string.digits),
    "card": lambda draws: _random_card_number(draws, True),
    "bad_card": lambda draws: _random_card_number(draws, False),
    "grouped_card": lambda draws: _format_digit_groups(
        draws, _random_card_number(draws, True)
    ),
    "grouped_bad_card": lambda draws: _format_digit_groups(
        draws, _random_card_number(draws, False)
    ),
}

"""Personal data replaced by keyed surrogates.

E-mail addresses, phone, card, account and social security numbers, IP
addresses and names are found by their form. Each is replaced by a value of
the same type and form that depends on a secret key alone: the same entity
gets the same surrogate everywhere, so references stay intact.

Two entities never share a surrogate. An entity's letters and digits, each
within its own class (vowel, consonant, digit; Latin or Cyrillic; upper or
lower case), are the digits of one number, which is replaced by the next one in a
keyed cycle of all numbers of that form. So nothing stays as it is. Where a surrogate must pass a check, such as
a card's check digit, the cycle is followed until it does, which keeps it
one-to-one. Given names are replaced within the names of the same gender and
script, and Russian surnames keep their gendered endings.

No step compares documents with each other, so nothing is shuffled. Defined
results: a null text stays null; texts without personal data come back
unchanged; texts of any length are searched whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from verst.llm.shingles import slices
from verst.sources.tables import read_table

#: For trials only. Whoever knows the key can undo the replacement, so production jobs pass their own.
TRIAL_KEY = "trial"

#: Common given names by script and gender.
GIVEN_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Mark Paul Steven"
    " Andrew Peter Hans Klaus Jürgen Wolfgang Pierre Jean Michel Philippe Carlos Juan José Luis Miguel Antonio"
    " Lars Erik Björn Stefan Marco Luca Giovanni Paolo Pavel Ivan Dmitri Ahmed Mohammed Omar Hiroshi Kenji Wei Raj",
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa Margaret Sandra Emily Emma"
    " Anna Laura Ursula Monika Sabine Petra Marie Sophie Nathalie Isabelle María Carmen Ana Isabel Lucía Elena"
    " Ingrid Astrid Birgit Greta Giulia Chiara Francesca Olga Natalia Irina Svetlana Fatima Aisha Yuki Mei Priya",
    "Александр Сергей Дмитрий Андрей Алексей Иван Михаил Николай Владимир Павел Пётр Юрий Олег Игорь Виктор Максим",
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия Людмила Галина Дарья Вера Надежда София",
)
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа"
CLASSES = ("aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789",
           "аеёиоуыэюя", "АЕЁИОУЫЭЮЯ", "бвгджзйклмнпрстфхцчшщ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ")

_NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+(?:[-'][A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+)?"
ENTITY = re.compile(
    r"(?<![\w@.+%-])(?:"
    r"(?P<email>[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>\d{13,19}(?!\w)|\d{4}(?:[ -]\d{4}){3}(?![\w-]))"
    r"|(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{2,5}\)?){2,5}(?!\w)|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w))"
    rf"|(?:{'|'.join(TITLES.split())})\.?\ (?P<titled>{_NAME}(?:\ {_NAME})?)"
    rf"|(?P<name>(?:{'|'.join(' '.join(GIVEN_NAMES).split())})\ {_NAME})(?!\w)"
    r")"
)
RUSSIAN_ENDING = re.compile(r"(?:ов|ев|ёв|ин|ын)а?$|ск(?:ий|ая)$")


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of 0 ... size - 1, or its inverse: six Feistel rounds
    over an even number of bits, repeated until the result is in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mixed(step: int, part: int) -> int:
        return int.from_bytes(hashlib.shake_256(b"%s|%s|%d|%d" % (key, tweak.encode(), step, part)).digest(half // 8 + 1), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for step in reversed(range(6)) if back else range(6):
            if back:
                left, right = right ^ mixed(step, left), left
            else:
                left, right = right, left ^ mixed(step, right)
        value = left << half | right
        if value < size:
            return value


def replace_number(value: int, size: int, key: bytes, tweak: str) -> int:
    """The number after ``value`` in a keyed cycle of 0 ... size - 1, so none stays as it is."""
    return permute((permute(value, size, key, tweak) + 1) % size, size, key, tweak, back=True)


def same_form(text: str, key: bytes, tweak: str, fixed: Callable[[int], bool] = lambda i: False) -> str:
    """Permute the letters and digits of ``text`` within their classes, but for ``fixed`` positions."""
    at = [(i, c, c.index(ch)) for i, ch in enumerate(text) if not fixed(i) for c in CLASSES if ch in c]
    value, size = 0, 1
    for _, c, digit in at:
        value, size = value * len(c) + digit, size * len(c)
    form = "".join(str(CLASSES.index(c)) for _, c, _ in at)
    value = replace_number(value, size, key, f"{tweak}|{form}") if size > 1 else 0
    out = list(text)
    for i, c, _ in reversed(at):
        value, digit = divmod(value, len(c))
        out[i] = c[digit]
    return "".join(out)


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def iban_remainder(account: str) -> int:
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def surrogate_name(name: str, key: bytes) -> str:
    """Replace each word of a name; given names stay within their gender and script."""
    words = []
    for word in name.split(" "):
        pool = next((p.split() for p in GIVEN_NAMES if word in p.split()), None)
        if pool:
            words.append(pool[replace_number(pool.index(word), len(pool), key, pool[0])])
        else:
            ending = RUSSIAN_ENDING.search(word)
            kept = ending.start() if ending else len(word)
            words.append(same_form(word, key, "name", lambda i: i >= kept))
    return " ".join(words)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one entity, of the same type and form."""
    if kind in ("titled", "name"):
        return surrogate_name(value, key)
    if kind == "ip":
        number = int.from_bytes(bytes(int(p) for p in value.split(".")), "big")
        return ".".join(str(b) for b in replace_number(number, 1 << 32, key, kind).to_bytes(4, "big"))
    if kind == "email":
        top = value.rindex(".")
        return same_form(value, key, kind, lambda i: i > top)
    if kind == "phone":
        country = len(re.match(r"(?:\+\d{1,3}(?=\D))?", value)[0])
        return same_form(value, key, kind, lambda i: i < country)
    if kind == "iban":
        new = same_form(value, key, kind, lambda i: i < 4)
        if iban_remainder(value) == 1:
            new = f"{new[:2]}{98 - iban_remainder(new[:2] + '00' + new[4:]):02d}{new[4:]}"
        return new
    new = same_form(value, key, kind)
    while kind == "card" and luhn(new) != luhn(value):
        new = same_form(new, key, kind)
    return new


def replace_entities(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and ``kind:start:end`` of every entity replaced."""
    found: list[str] = []
    surnames: dict[str, str] = {}

    def change(match: re.Match) -> str:
        kind, value = match.lastgroup, match[match.lastgroup]
        new = surrogate(kind, value, key)
        found.append(f"{'name' if kind == 'titled' else kind}:{match.start(kind)}:{match.end(kind)}")
        if kind in ("titled", "name"):
            surnames[value.split(" ")[-1]] = new.split(" ")[-1]
        return match[0][: match.start(kind) - match.start()] + new

    new = ENTITY.sub(change, text)
    if surnames:  # later mentions of a person by surname alone
        chosen = sorted(surnames, key=len, reverse=True)
        spans = [tuple(map(int, f.split(":")[1:])) for f in found]
        alone = [m for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, chosen))})\b", text)
                 if not any(a < m.end() and m.start() < b for a, b in spans)]
        if alone:
            found += [f"name:{m.start()}:{m.end()}" for m in alone]
            found.sort(key=lambda f: int(f.split(":")[1]))
            out, at = [], 0
            for f in found:
                kind, start, end = f.split(":")
                value = text[int(start) : int(end)]
                out += [text[at : int(start)], surnames.get(value) or surrogate(kind, value, key)]
                at = int(end)
            new = "".join(out) + text[at:]
    return new, found


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates, and entities (``kind:start:end`` in the
    original, characters from 0) for each of ``docs(doc_id, text)``."""
    secret = hashlib.sha256(key.encode()).digest()

    def change(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [(None, []) if t is None else replace_entities(t, secret) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([t for t, _ in rows], pa.string()),
                     pa.array([e for _, e in rows], pa.list_(pa.string()))],
                    ["doc_id", "text", "entities"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        change, "doc_id long, text string, entities array<string>"
    )


def pseudonymise_documents(spark: SparkSession, root: str, key: str = TRIAL_KEY) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return replace_personal_data(read_table(spark, root, "documents"), key)

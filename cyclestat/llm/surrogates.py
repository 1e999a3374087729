"""Replace personal data by surrogates that keep type, format, gender and script.

The same person, address or number gets the same surrogate in every document,
derived from a secret key, and two different ones never share one.  Surrogates
are drawn by keyed hash, so two may fall together, or one may equal real data
of the corpus; such clashes are looked for over all documents before anything
is replaced, and redrawn until none is left.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclestat.llm.person_names import GIVEN, PARTICLES, SYLLABLES, TITLES
from cyclestat.plans.common import materialize
from cyclestat.sources.tables import read_table

_EMAIL_NAME = re.compile(r"[\w.+%-]{1,64}$")
_EMAIL_HOST = re.compile(r"[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_SECRET = re.compile(r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])")
_ADDRESS = re.compile(r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)")
#: Whole addresses of the sixth version, or shortened ones; the first group is written out, unlike that of a scope in code.
_ADDRESS6 = re.compile(r"(?<![\w:.])(?=[A-Fa-f:]*\d)[0-9A-Fa-f]{4}:[0-9A-Fa-f:]{2,34}(?![\w:])")
_ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)(?!\w)")
_RUN = re.compile(r"[+(\d][\d+() ./-]{5,}\d")
_EDGE, _STOP = r"(?<!\w)(?<!\d\.)", r"(?!\w|\.\d)"
#: Layouts of phone numbers that tell where the number ends, and those of other numbers with a prefix, which run on.
_PHONES = (
    r"(?:\+|00)1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
    r"(?:\+|00)3[34][ .-]?(?:\(0\)[ .-]?)?\d(?:[ .-]?\d){8}",
    r"(?:\+|00)44[ .-]?(?:\(0\)[ .-]?)?\d(?:[ .-]?\d){9}",
    r"(?:\+|00)\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{2,5})[ .-]?\d{5,9}",
    r"\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}",
    r"\(\d{2,5}\)[ .-]?\d{5,9}",
    r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"1?[2-9]\d{9}",
    r"0\d(?:[ .-]\d\d){4}",
)
_OTHER_PHONE = r"(?:(?:\+|00)\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{1,4}\)[ .-]?)\d(?:[ .-]?\d){6,10}"
#: Numbers within Britain, France and Germany, where the area code starts with 0, and within Spain, where there is none.
_NATIONAL = (
    r"0[1-9]\d{7,10}",
    r"0[1-9]\d{1,4}[ ./-]\d{5,9}(?:-\d{1,4})?",
    r"0[1-9]\d{1,4}[ ./-]\d{3,4}[ .-]\d{3,5}",
    r"0[1-9]\d{1,4}[ ./-]\d\d(?:[ .-]\d\d){2,3}",
)
#: After one or two digits, the groups of three are the rest of a larger number.
_SPANISH = r"(?<![^\d][ .]\d[ .])(?<![^\d][ .]\d\d[ .])(?:[6-9]\d\d(?:[ .-]?\d{3}){2}|[6-9]\d\d(?:[ .-]\d\d){3}|[89]\d[ .-]\d{3}(?:[ .-]\d\d){2})"
_AMERICAN = re.compile(r"(?:(?:\+|00)?1[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}")
_COUNTRY = re.compile(r"(?:00)?(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: Layouts of card numbers; none is issued that starts like a year.  Any 16 digits are taken for a card, also with a
#: slip in them.  Other lengths without gaps are so often something else (article numbers, milliseconds) that
#: issuer and checksum must fit.
_CARD = r"(?<!\+)(?!(?:19|20)\d\d[ .-])(?:{})"
_LONG_CARD = _CARD.format(r"\d{4}([ .-])\d{4}\1\d{4}\1\d{4}\1\d{1,3}")
_SOLID_CARD = _CARD.format(r"[2-6]\d{12,18}")
_USUAL_CARD = _CARD.format(r"\d{16}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}[ .-]\d{6}[ .-]\d{4,5}|\d{4}(?:[ .-]\d{3}){3}|\d{6}[ .-]\d{7,13}")
_ANY_CARD = r"(?<!\d[ .-])(?<!\+)[2-6](?:[ .-]?\d){12,18}(?![ .-]\d)"
#: Kind, layout and whether the checksum must hold, the surest first: what one has taken, the later ones do not see.
_NUMBERS = tuple((kind, re.compile(f"{_EDGE}(?:{layout}){_STOP}"), checked) for kind, layout, checked in (
    ("address", _ADDRESS.pattern, False),
    ("social", r"(?<!\d-)\d{3}-\d{2}-\d{4}(?!-\d)", False),
    ("card", rf"(?<!\d[ .-])(?:{_USUAL_CARD})(?![ .-]\d)", False),
    ("card", _SOLID_CARD, True),
    ("phone", "|".join((*_PHONES, _SPANISH)), False),
    ("card", _LONG_CARD, True),
    ("card", _USUAL_CARD, True),
    ("phone", "|".join(_NATIONAL), False),
    ("phone", _OTHER_PHONE, False),
    ("card", _USUAL_CARD, False),
    ("card", _ANY_CARD, True),
))
#: Draws after which a surrogate may equal other real data.
_AVOIDING = 12
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Entity:
    """Personal data at ``start`` to ``end`` of a text; ``value`` is what names it, whatever its case or spacing."""

    start: int
    end: int
    kind: str
    value: str


def _script(text: str) -> str:
    name = next((unicodedata.name(letter, "") for letter in text if letter.isalpha()), "")
    return name.split(" ")[0].title() if name.split(" ")[0].title() in SYLLABLES else "Latin"


def name_lines(more: Mapping[tuple[str, str], str] | None = None) -> dict[tuple[str, str], list[str]]:
    """Given names by script and gender, with ``more`` of them; a name stays in the first line that has it."""
    lines, seen = {}, set()
    for line in GIVEN:
        names = [name for name in dict.fromkeys(f"{GIVEN[line]} {(more or {}).get(line, '')}".split()) if name not in seen]
        seen.update(names)
        lines[line] = names
    return lines


class Detector:
    """Finds e-mail and network addresses, phone, card, account and social security numbers, access tokens and names."""

    def __init__(self, more_names: Mapping[tuple[str, str], str] | None = None):
        self.given = {name: line for line, names in name_lines(more_names).items() for name in names}
        self.titles = {title: gender for gender, titles in TITLES.items() for title in titles.split()}
        self.starts = self.given.keys() | self.titles.keys()

    def find(self, text: str) -> list[Entity]:
        """All entities in order; where two overlap, the one that starts first, then the longer."""
        found = [*self._emails(text), *self._numbers(text), *self._names(text)]
        found += [Entity(*match.span(), "secret", match[0].lower()) for match in _SECRET.finditer(text)]
        found += [*self._accounts(text), *self._addresses6(text)]
        kept, end = [], 0
        for entity in sorted(found, key=lambda entity: (entity.start, -entity.end)):
            if entity.start >= end:
                kept.append(entity)
                end = entity.end
        return kept

    def _emails(self, text: str):
        at = text.find("@")
        while at >= 0:
            name, host = _EMAIL_NAME.search(text[max(0, at - 64):at]), _EMAIL_HOST.match(text, at + 1)
            if name and host:
                start = at - len(name[0])
                yield Entity(start, host.end(), "email", text[start:host.end()].lower())
            at = text.find("@", at + 1)

    @staticmethod
    def _accounts(text: str):
        for match in _ACCOUNT.finditer(text):
            # The groups may run on into a capitalised word or a number after the account.
            shown = match[0]
            while len(number := shown.replace(" ", "")) >= 15:
                if _remainder(number) == 1:
                    yield Entity(match.start(), match.start() + len(shown), "account", number)
                    break
                shown = shown.rpartition(" ")[0]

    @staticmethod
    def _addresses6(text: str):
        for match in _ADDRESS6.finditer(text):
            try:
                yield Entity(*match.span(), "address6", str(IPv6Address(match[0])))
            except AddressValueError:
                continue

    def _numbers(self, text: str):
        for run in _RUN.finditer(text):
            # With two characters before and after, which tell whether a number starts and ends here.
            low = max(0, run.start() - 2)
            rest = text[low:run.end() + 2]
            for kind, layout, checked in _NUMBERS:
                parts, at, done = [], 0, 0
                while match := layout.search(rest, at):
                    digits = re.sub(r"\D", "", match[0])
                    if checked and _luhn(digits) or kind == "phone" and len(digits) < (9 if digits[0] in "06789" else 10):
                        at = match.start() + 1
                        continue
                    yield Entity(low + match.start(), low + match.end(), kind, self._value(kind, match[0], digits))
                    parts += [rest[done:match.start()], "\0" * len(match[0])]
                    at = done = match.end()
                if done:
                    rest = "".join([*parts, rest[done:]])

    @staticmethod
    def _value(kind: str, shown: str, digits: str) -> str:
        """What names a number in every layout: of a phone number the digits without country code and leading 0."""
        if kind != "phone":
            return shown if kind == "address" else digits
        if _AMERICAN.fullmatch(shown):
            digits = digits[-10:]
        elif shown.startswith(("+", "00")):
            digits = digits[_COUNTRY.match(digits).end():]
        return digits.removeprefix("0")

    def _names(self, text: str):
        if self.starts.isdisjoint(_WORD.findall(text)):
            return
        words, place = list(_WORD.finditer(text)), 0
        while place < len(words):
            word = words[place][0]
            place += 1
            if word in self.given:
                script, gender = self.given[word]
                yield Entity(*words[place - 1].span(), "given", word)
            elif word in self.titles:
                script, gender = None, self.titles[word]
            else:
                continue
            while (part := self._next_part(text, words, place, titled=word in self.titles)) is not None:
                shown, place = words[part][0], part + 1
                if shown in self.given:
                    yield Entity(*words[part].span(), "given", shown)
                elif len(shown) > 1:
                    yield Entity(*words[part].span(), f"family {gender} {script or _script(shown)}", shown.title())
                word = shown

    def _next_part(self, text: str, words: list, place: int, titled: bool) -> int | None:
        """The word that carries on the name before ``place``: capitalised, after a space, a hyphen or particles."""
        for part in range(place, len(words)):
            before, word = words[part - 1], words[part][0]
            between = text[before.end():words[part].start()]
            if between not in (" ", "-", "'", "’") and not (between == ". " and (titled or len(before[0]) == 1)):
                return None
            if word[0].isupper() and word not in self.titles:
                return part
            if word not in PARTICLES:
                return None
        return None


class Surrogates:
    """Keyed surrogates; ``attempt`` numbers the draws for one value."""

    def __init__(self, key: bytes, more_names: Mapping[tuple[str, str], str] | None = None):
        self.key = blake2b(key, digest_size=32).digest()
        self.given = {}
        for names in name_lines(more_names).values():
            # A keyed rotation: every name moves, and no two to the same.
            ring = sorted(names, key=lambda name: self._number("given", name, 0))
            self.given.update(zip(ring, [*ring[1:], ring[0]], strict=True))

    def _number(self, kind: str, value: str, attempt: int) -> int:
        return int.from_bytes(blake2b(f"{kind}\0{value}\0{attempt}".encode(), key=self.key, digest_size=64).digest())

    def _like(self, kind: str, value: str, attempt: int) -> str:
        """A random text of the same shape: digits for digits, letters of the script for letters."""
        letters = {"Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "Greek": "αβγδεζηθικλμνξοπρστυφχψω"}.get(_script(value), "abcdefghijklmnopqrstuvwxyz")
        drawn, out = 0, []
        for place, letter in enumerate(value):
            if place % 64 == 0:
                drawn = self._number(kind, f"{place}\0{value}", attempt)
            pool = "0123456789" if letter.isdigit() else letters if letter.isalpha() else letter
            drawn, pick = divmod(drawn, len(pool))
            out.append(pool[pick])
        return "".join(out)

    def draw(self, kind: str, value: str, attempt: int = 0) -> str:
        """The surrogate of a value, in the form that :class:`Entity` gives values."""
        if kind == "given":
            return self.given[value]
        if kind == "email":
            name, _, host = value.partition("@")
            labels = host.split(".")
            # Addresses of one host keep a host in common; a name too short to differ grows.
            hidden = ".".join([*(self._like("host", label, 0) for label in labels[:-1]), labels[-1]])
            return f"{self._like('email', name + 'x' * (attempt // 3), attempt)}@{hidden}"
        if kind == "address":
            number = self._number(kind, value, attempt)
            return ".".join(str(1 + (number >> 8 * place) % 254) for place in range(4))
        if kind == "address6":
            # One of the eighth of all addresses that is in public use.
            return str(IPv6Address((1 << 125) + self._number(kind, value, attempt) % (1 << 125)))
        if kind == "account":
            rest = self._like(kind, value[4:], attempt).upper()
            return f"{value[:2]}{98 - _remainder(f'{value[:2]}00{rest}'):02d}{rest}"
        if kind == "secret":
            return f"{self._number(kind, value, attempt):0128x}"[:len(value)]
        if kind.startswith("family "):
            _, gender, script = kind.split()
            first, last, endings = SYLLABLES[script]
            number, name = self._number("family", value, attempt), ""
            for _ in range(3 + attempt // 3):
                number, one = divmod(number, len(first))
                number, two = divmod(number, len(last))
                name += first[one] + last[two]
            return (name + endings[gender]).title()
        digits = self._like(kind, value, attempt)
        if kind == "card" and _luhn(value) == 0:
            digits = digits[:-1] + "0"
            digits = digits[:-1] + str(-_luhn(digits) % 10)
        return digits

    @staticmethod
    def show(entity: Entity, shown: str, surrogate: str) -> str:
        """The surrogate written the way the original was: its separators, its prefix, its capitals."""
        if entity.kind in ("phone", "card", "social"):
            digits, out = list(surrogate), []
            for letter in reversed(shown):
                out.append(digits.pop() if letter.isdigit() and digits else letter)
            return "".join(reversed(out))
        if entity.kind == "account":
            letters = iter(surrogate)
            return "".join(letter if letter == " " else next(letters) for letter in shown)
        return surrogate.upper() if shown.isupper() else surrogate


def _luhn(digits: str) -> int:
    """The checksum of a card number, 0 for a valid one."""
    doubled = [int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10


def _remainder(account: str) -> int:
    """The checksum of an international account number, 1 for a valid one."""
    return int("".join(str(int(letter, 36)) for letter in account[4:] + account[:4])) % 97


def _redrawn(values: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` of the values whose first surrogate clashed.

    A surrogate clashes if it stands for several values or is itself a value
    of the corpus.  Of the values that share one, the first keeps it.  All
    others draw again until every surrogate stands for one value.
    Where real data fills most numbers of a length, a value that has drawn
    many times may take another's real number, so that this always ends.
    """
    spark = values.sparkSession

    def draws(rows: DataFrame, attempt: int) -> DataFrame:
        def draw(batches):
            source = Surrogates(key)
            for batch in batches:
                made = [source.draw(kind, value, attempt) for kind, value in zip(*(batch.column(x).to_pylist() for x in ("kind", "value")), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], ["kind", "value", "surrogate"])

        return rows.select("kind", "value").mapInArrow(draw, "kind string, value string, surrogate string")

    # Given names change places among themselves, so they never clash.
    family = lambda rows: rows.withColumn("class", F.substring_index("kind", " ", 1))
    real = family(values).select("class", F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
    settled, waiting, attempt = None, values.where("kind <> 'given'"), 0
    while True:
        drawn = family(materialize(spark, draws(waiting, attempt), "surrogates"))
        # Values settled in earlier rounds keep what they have.
        claims = drawn.withColumn("round", F.lit(attempt))
        claims = claims if settled is None else settled.unionByName(claims)
        first = claims.groupBy("class", "surrogate").agg(F.min(F.struct("round", "value")).alias("owner"))
        judged = claims.join(first, ["class", "surrogate"]).join(real, ["class", "surrogate"], "left").withColumn(
            "good", (F.col("owner.round") == F.col("round")) & (F.col("owner.value") == F.col("value"))
            & (F.col("real").isNull() | (F.lit(attempt >= _AVOIDING) & (F.col("surrogate") != F.col("value")))))
        judged = materialize(spark, judged.select("class", "kind", "value", "surrogate", "round", "good"), "surrogates")
        settled, waiting = judged.where("good").drop("good"), judged.where("NOT good").select("kind", "value")
        if waiting.isEmpty():
            return materialize(spark, settled.where("round > 0").select("kind", "value", "surrogate"), "surrogates")
        attempt += 1


def replace_personal_data(documents: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text",
                          more_names: Mapping[tuple[str, str], str] | None = None) -> DataFrame:
    """Replace all personal data found in whole texts by surrogates.

    Returns ``doc_id``, ``text`` and ``n_replaced``.  A text without personal data
    is returned unchanged, a NULL text stays NULL.  Given names move within
    their gender and script; a family name keeps both; numbers keep their
    length and separators, and valid card and account numbers stay valid.  The texts
    are read twice; repeated rows are replaced alike; other columns are not carried.
    ``more_names`` adds given names to those of :data:`~cyclestat.llm.person_names.GIVEN`,
    by script and gender, separated by spaces.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("code", F.xxhash64("doc_id", "text"))

    def detect(batches):
        detector = Detector(more_names)
        for batch in batches:
            found = [(code, *pair) for code, text in zip(batch.column("code").to_pylist(), batch.column("text").to_pylist(), strict=True)
                     for pair in {(entity.kind, entity.value) for entity in detector.find(text or "")}]
            yield pa.RecordBatch.from_pylist([dict(zip(("code", "kind", "value"), row, strict=True)) for row in found],
                                             pa.schema([("code", pa.int64()), ("kind", pa.string()), ("value", pa.string())]))

    entities = materialize(spark, texts.select("code", "text").mapInArrow(detect, "code long, kind string, value string"), "surrogates")
    redrawn = _redrawn(entities.select("kind", "value").distinct(), key)
    own = entities.join(redrawn, ["kind", "value"]).groupBy("code").agg(
        F.collect_set(F.concat_ws("\0", "kind", "value", "surrogate")).alias("redrawn"))
    own = materialize(spark, own, "surrogates")

    def replace(batches):
        detector, source = Detector(more_names), Surrogates(key, more_names)
        for batch in batches:
            texts, counts = [], []
            for text, redrawn in zip(batch.column("text").to_pylist(), batch.column("redrawn").to_pylist(), strict=True):
                special = {(kind, value): surrogate for kind, value, surrogate in (row.split("\0") for row in redrawn or ())}
                parts, at, found = [], 0, detector.find(text or "")
                for entity in found:
                    surrogate = special.get((entity.kind, entity.value)) or source.draw(entity.kind, entity.value)
                    parts += [text[at:entity.start], source.show(entity, text[entity.start:entity.end], surrogate)]
                    at = entity.end
                texts.append("".join([*parts, text[at:]]) if found else text)
                counts.append(len(found))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             ["doc_id", "text", "n_replaced"])

    matched = texts.join(own, "code", "left").select("doc_id", "text", "redrawn")
    return matched.mapInArrow(replace, "doc_id long, text string, n_replaced long")


def document_surrogates(spark, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced; the key stands for one kept secret in production."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"), key=b"surrogate key of this corpus")

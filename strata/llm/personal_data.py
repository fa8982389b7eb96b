"""Personal data in texts, disguised or not, with its place in the original text.

E-mail addresses, IP addresses, card numbers and telephone numbers are found
as they stand. Disguises are then undone by two transducers: the first turns
look-alike characters into the ASCII ones they imitate, the second rewrites
spelled digits and written-out "at" and "dot". Both keep the source span of
everything they write, so an identifier found in the plain text leads back to
the characters of the original that spell it.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Digits from zero to nine, as read out in English, German, French and Spanish.
DIGIT_WORDS = (
    ("zero", "null", "zéro", "cero", "oh"),
    ("one", "eins", "un", "uno"),
    ("two", "zwei", "zwo", "deux", "dos"),
    ("three", "drei", "trois", "tres"),
    ("four", "vier", "quatre", "cuatro"),
    ("five", "fünf", "cinq", "cinco"),
    ("six", "sechs", "seis"),
    ("seven", "sieben", "sept", "siete"),
    ("eight", "acht", "huit", "ocho"),
    ("nine", "neun", "neuf", "nueve"),
)
AT_WORDS = "at|arobase|arroba"
DOT_WORDS = "dot|punkt|point|punto"

# Cyrillic and Greek letters, and the Latin ones that they look like.
LOOKALIKES = dict(zip("авсԁеһіјкӏмпорԛѕтхуАВСЕНІЈКМОРЅТХУαβεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "abcdehijklmnopqstxyABCEHIJKMOPSTXYabeiknoptuxABEZHIKMNOPTYX"))

# Top-level domains that make "name at place dot com" an address although nothing but plain words says so.
PLAIN_DOMAINS = frozenset("com org net edu gov info biz io me co app dev ai eu de at ch fr be es uk us ca mx ar cl pe au nz nl se pl "
                          "pt br ru jp cn kr example test invalid local".split())

ADDRESS_RUN = re.compile(r"[A-Za-z0-9._%+-]++@?")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_OF = {word: str(digit) for digit, words in enumerate(DIGIT_WORDS) for word in words}
_WORD = "|".join(sorted(DIGIT_OF, key=len, reverse=True))
_OPEN, _CLOSE = r"(?<!\s)\s*+[\[({<]\s*+", r"\s*+[\])}>]\s*+"
_DOT_AHEAD = rf"(?:\s*+[\[({{<]\s*+(?:{DOT_WORDS}|\.)|[\s_-]++(?:{DOT_WORDS}|\.)[\s_-]|\.[a-z])"
DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}(?:{AT_WORDS}|@){_CLOSE})"
    rf"|(?P<dot>{_OPEN}(?:{DOT_WORDS}|\.){_CLOSE})"
    rf"|(?P<plain_at>(?<!\s)(?:\s++(?:[_-]++(?:{AT_WORDS})[_-]++|{AT_WORDS}|@)\s++|[_-]++(?:{AT_WORDS})[_-]++)"
    rf"(?=[a-z0-9-]{{1,63}}?{_DOT_AHEAD}))"
    rf"|(?P<plain_dot>(?<=[a-z0-9])(?:\s++(?:[_-]++(?:{DOT_WORDS})[_-]++|{DOT_WORDS}|\.)\s++|[_-]++(?:{DOT_WORDS})[_-]++)"
    rf"(?=[a-z0-9]))"
    rf"|(?P<plus>\bplus\s++(?=[0-9]|(?:{_WORD})\b)|\+\s++(?=(?:{_WORD})\b))"
    rf"|(?P<letters>(?<![a-z0-9])(?=[oil]*+[0-9])[0-9]*+[oil][0-9oil]*+(?![a-z0-9]))"
    rf"|(?P<digit>\b(?:{_WORD})\b)(?P<gap>[\s,-]++(?=(?:{_WORD})\b))?", re.IGNORECASE)
BRACKETED = re.compile(rf"[\[({{<]\s*+(?:{AT_WORDS}|{DOT_WORDS}|[@.])|\s@\s|\s(?:{AT_WORDS})\s++[a-z0-9-]++\.[a-z]"
                       "|[0-9][oil]|[oil][0-9]", re.IGNORECASE)
DIGIT_LETTERS = str.maketrans("OoIiLl", "001111")
LETTERS = re.compile(r"[^\W\d_]+")
SIGNS = {"at": "@", "dot": ".", "plain_at": "@", "plain_dot": ".", "plus": "+"}
INVISIBLE = re.compile(r"[\u00ad\u180e\u200b-\u200f\u2060-\u2064\ufeff]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each run of letters is looked at once, however long."""
    done = text.find("@")
    if done < 0:
        return
    while done and ADDRESS_RUN.match(text[done - 1]):
        done -= 1
    for run in ADDRESS_RUN.finditer(text, done):
        start = max(run.start(), done)
        if text[run.end() - 1] == "@" and start < run.end() - 1 and (domain := DOMAIN.match(text, run.end())):
            done = domain.end()
            yield start, done


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the undisguised identifiers, by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if m.end() - m.start() > 15 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _plain_character(c: str) -> str:
    """The ASCII character that ``c`` stands for, or ``c`` itself."""
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    if unicodedata.category(c) == "Nd":
        return str(unicodedata.digit(c))
    if unicodedata.category(c) in ("Pd", "Zs"):
        return "-" if unicodedata.category(c) == "Pd" else " "
    plain = unicodedata.normalize("NFKC", c)
    return plain if len(plain) == 1 and plain.isascii() else c


def undo_lookalikes(text: str) -> str:
    """The text with every look-alike character replaced; the length stays."""
    if text.isascii():
        return text
    table = {ord(c): plain for c in set(text) if c > "\x7f" and (plain := _plain_character(c)) != c}
    return text.translate(table) if table else text


class Rewritten:
    """A text made of pieces of another one, each copied or replaced."""

    def __init__(self, source: str):
        self.source, self.parts, self.length, self.read = source, [], 0, 0
        self.at, self.spans, self.kinds = [], [], []

    def _add(self, written: str, start: int, end: int, kind: str) -> None:
        if written:
            self.at.append(self.length)
            self.spans.append((start, end))
            self.kinds.append(kind)
            self.parts.append(written)
            self.length += len(written)

    def replace(self, start: int, end: int, written: str, kind: str) -> None:
        self._add(self.source[self.read:start], self.read, start, "")
        self._add(written, start, end, kind)
        self.read = end

    def text(self) -> str:
        self.replace(len(self.source), len(self.source), "", "")
        return "".join(self.parts)

    def origin(self, start: int, end: int) -> tuple[int, int, set[str]]:
        """The source span of a span of the text, and the kinds of replacement in it."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        low = self.spans[first][0] + (0 if self.kinds[first] else start - self.at[first])
        high = self.spans[last][1] if self.kinds[last] else self.spans[last][0] + end - self.at[last]
        return low, high, set(self.kinds[first:last + 1]) - {""}


def _may_be_disguised(text: str) -> bool:
    """Whether the text has any word or bracket that ``DISGUISE`` could make an identifier of."""
    words = LETTERS.findall(text.lower())
    return (sum(map(DIGIT_OF.__contains__, words)) > 1 or not set(DOT_WORDS.split("|")).isdisjoint(words)
            or BRACKETED.search(text) is not None)


def undo_disguises(text: str) -> Rewritten:
    """The text with spelled digits, "at" and "dot" as signs and without invisible characters."""
    out = Rewritten(text)
    hidden = [(m.start(), m.end(), "", "") for m in INVISIBLE.finditer(text)] if not text.isascii() else []
    edits = []
    for m in DISGUISE.finditer(text) if _may_be_disguised(text) else ():
        if m["digit"]:
            edits.append((*m.span("digit"), DIGIT_OF[m["digit"].lower()], "digit"))
            if m["gap"]:
                edits.append((*m.span("gap"), "", ""))
        elif m["letters"]:
            edits.append((*m.span(), m[0].translate(DIGIT_LETTERS), "letters"))
        else:
            edits.append((*m.span(), SIGNS[m.lastgroup], m.lastgroup))
    for edit in sorted(hidden + edits):
        if edit[0] >= out.read:
            out.replace(*edit)
    return out


def _hidden(text: str, same_length: str, at: int) -> bool:
    """Whether the character there is invisible or imitates a letter or digit."""
    return 0 <= at < len(text) and (INVISIBLE.match(text[at]) is not None
                                    or text[at] != same_length[at] and same_length[at].isalnum())


def _is_address(value: str, source: str, replaced: set[str]) -> bool:
    """Whether "name at place dot com" is meant as an address, so that plain sentences are none."""
    if "plain_at" not in replaced:
        return True
    name, domain = value.split("@")
    if domain.rsplit(".", 1)[1].lower() not in PLAIN_DOMAINS:
        return False
    return not replaced.isdisjoint(("dot", "plain_dot")) or " @ " in source or re.search("[0-9._]", name) is not None


def find_disguised(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, plain value) of identifiers that only show once disguises are undone.

    A span that touches one of ``known`` counts only if that one ends at a
    look-alike or invisible character, so that it is a part of the whole.
    """
    same_length = undo_lookalikes(text)
    rewritten = undo_disguises(same_length)
    plain = rewritten.text()
    if plain == text:
        return []
    taken = sorted((start, end) for _, start, end in known)
    found = []
    for kind, start, end in find_identifiers(plain):
        low, high, replaced = rewritten.origin(start, end)
        value = plain[start:end]
        if value == text[low:high] or kind == "email" and not _is_address(value, same_length[low:high], replaced):
            continue
        before = bisect_right(taken, (high - 1, len(text))) - 1
        touched = [taken[i] for i in range(max(before - 3, 0), before + 1) if taken[i][1] > low]
        if all(low <= s and e <= high and (_hidden(text, same_length, s - 1) or _hidden(text, same_length, e)) for s, e in touched):
            found.append((kind, low, high, value))
    return found


def personal_data(text: str | None) -> list[dict]:
    """All identifiers of a text, by kind and then by start; null counts as empty."""
    text = text or ""
    plain = find_identifiers(text)
    found = [(*span, text[span[1]:span[2]], False) for span in plain]
    found += [(*span, True) for span in find_disguised(text, plain)]
    found.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
    return [dict(zip(("kind", "start", "end", "value", "disguised"), x)) for x in found]


SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                       ("disguised", pa.bool_())])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, found) of every row of ``docs`` (doc_id, text).

    ``found`` lists kind, start, end, plain value and whether it was disguised;
    start and end count code points of the original text, end exclusive. It is
    empty for null and empty texts. Repeated rows are kept; other columns are
    ignored.
    """

    def search(batches):
        for batch in batches:
            spans = pa.array([personal_data(text.as_py()) for text in batch.column(1)], pa.list_(SPAN_TYPE))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, found array<struct<kind string, start long, end long, value string, disguised boolean>>")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document.

    The counts and ``base_sha256`` cover what stands there undisguised;
    ``spans`` and ``n_disguised`` also what was disguised.
    """
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("found", lambda x: ~x["disguised"])

    def count(kind):
        return F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda x: x["disguised"])).cast("long").alias("n_disguised"))

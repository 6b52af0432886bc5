"""Personal data by anchor expansion.

An Aho-Corasick automaton finds the anchors in one pass over a text: at-signs,
plus signs, digits, address schemes and words that announce an identifier. At
each anchor a small local parser expands to the boundaries of the item and
checks it, so the text between anchors costs nothing more.

Null and empty texts have no spans. Repeated rows are each searched on their
own, an empty table gives an empty result, and ``redact`` keeps extra columns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podium.llm.common import map_batches
from podium.sources.tables import scan_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "url")
# Web addresses are reported but are no reason to change a text.
PERSONAL_KINDS = (*BASE_KINDS, "account")

# Words followed by a personal identifier or a credential.
CUES = ("password", "passwd", "token", "secret", "api_key", "iban", "ssn", "passport", "account no", "account number")
# The fixed beginning of cloud access keys, which carry no cue word.
KEY_PREFIX = "AKIA"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A value of any length; one dot or two, as in signed web tokens, are part of it when it goes on behind them.
CUED = re.compile(r"""[ ]?[:=#]?[ ]?["']?([A-Za-z0-9](?:[A-Za-z0-9_/+=-]|\.{1,2}(?=[A-Za-z0-9_/+=-])){5,}+)""")
KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
URL = re.compile(r"://[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s<>\"]*)?")
SCHEMES = ("https", "http", "ftp")

Span = tuple[str, int, int]


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for sign in "0123456789":
        anchors.add_word(sign, ("digit", 1))
    for word, kind in (("@", "email"), ("+", "phone"), ("://", "url"), (KEY_PREFIX, "key")):
        anchors.add_word(word, (kind, len(word)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            anchors.add_word(form, ("cue", len(form)))
    anchors.make_automaton()
    return anchors


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


class Finder:
    """Finds the spans of one text at a time; positions are code points, ends exclusive."""

    def __init__(self) -> None:
        self.anchors = _automaton()

    def spans(self, text: str) -> list[Span]:
        """All spans, by kind in the order of ``KINDS``, then by start."""
        found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
        # Where the next item of a kind may start: matches of one kind do not overlap.
        free = dict.fromkeys(KINDS, 0)
        for last, (anchor, length) in self.anchors.iter(text):
            at = last - length + 1
            if anchor == "digit":
                if at >= free["ip"]:
                    self._ip(text, at, free, found["ip"])
                if at >= free["card"]:
                    self._card(text, at, free, found["card"])
            elif anchor == "email":
                self._email(text, at, free, found["email"])
            elif anchor == "phone":
                self._phone(text, at, free, found["phone"])
            elif anchor == "url":
                self._url(text, at, free, found["url"])
            else:
                self._account(text, at, last + 1, anchor, free, found["account"])
        return [span for kind in KINDS for span in found[kind]]

    def _email(self, text, at, free, out) -> None:
        start = at
        while start > free["email"] and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free["email"] = domain.end()
            out.append(("email", start, domain.end()))

    def _ip(self, text, at, free, out) -> None:
        match = IP.match(text, at)
        free["ip"] = match.end() if match else DIGITS.match(text, at).end()
        if match and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.groups()):
            out.append(("ip", at, match.end()))

    def _card(self, text, at, free, out) -> None:
        match = CARD.match(text, at)
        free["card"] = match.end() if match else at + 1
        if match:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", at, match.end()))

    def _phone(self, text, at, free, out) -> None:
        match = PHONE.match(text, at) if at >= free["phone"] else None
        if match:
            free["phone"] = match.end()
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                out.append(("phone", at, match.end()))

    def _url(self, text, at, free, out) -> None:
        scheme = next((s for s in SCHEMES if text.endswith(s, free["url"], at)), None)
        match = URL.match(text, at) if scheme else None
        if match:
            end = match.start() + len(match[0].rstrip(".,;:!?)'"))
            free["url"] = end
            out.append(("url", at - len(scheme), end))

    def _account(self, text, at, after, anchor, free, out) -> None:
        if at < free["account"] or (at and text[at - 1].isalnum()):
            return
        if anchor == "key":
            match, group = KEY.match(text, at), 0
        else:
            match, group = CUED.match(text, after), 1
        if match and any(c.isdigit() for c in match[group]):
            free["account"] = match.end()
            out.append(("account", match.start(group), match.end(group)))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = Finder()
    for batch in batches:
        rows = []
        for text in batch["text"]:
            spans = finder.spans(text.as_py() or "")
            base = [s for s in spans if s[0] in BASE_KINDS]
            counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
            rows.append((*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
        )


def find_private_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): counts per kind, a digest of the base spans, and all spans."""
    return map_batches(
        docs.select("doc_id", "text"), _find,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    )


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one mask."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = Finder()
    for batch in batches:
        texts = []
        for text in batch["text"].to_pylist():
            spans = [s for s in finder.spans(text or "") if s[0] in PERSONAL_KINDS]
            texts.append(masked(text, spans) if spans else text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by masks such as ``<EMAIL>``; other columns unchanged."""
    return map_batches(docs, _redact, docs.schema)


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every stored document."""
    return find_private_data(scan_table(spark, root, "documents"))

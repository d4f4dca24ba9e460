"""PII detection using regex patterns, plus a tagger for what the patterns miss.

The tagger is a conditional random field (CRF) that uses only the *shape* of each word, such as
``Xx`` or ``ddd-dd-dddd``, and a few cue words. It therefore needs few training examples and
memorises none of them. Each line of a text is one sequence.
"""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from stubline.llm.batches import to_code_points, lookup_hashes, runs, slice_batches
from stubline.llm.corpus import sanitized_text
from stubline.llm.crf import PackedSequences, Crf, train_crf
from stubline.llm.words import WordScanner

# Context words that often appear next to PII, grouped by category.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora",
    "street": "street road avenue lane drive boulevard rue calle straße",
    "phone": "phone tel telephone telefon call mobile fax",
    "account": "card visa iban account",
    "identity": "ssn passport",
    "birth": "born birthday dob",
    "product": "version release build order invoice isbn",
}

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)
_TRIMMED_SPAN_PATTERN = re.compile(r"[+(]?[^\W_](?:.*[^\W_])?", re.DOTALL)


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (prefilter regex, match regex, validator). The optional suffixes let a failed
# candidate consume its whole run of characters, which keeps scans linear in the text length.
PATTERNS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?",
        lambda found: "@" in found,
    ),
    "ip": (r"\.[0-9]", r"[0-9]++(?:(?:\.[0-9]++){3})?", _is_ip),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (
        "",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``kind, start, end`` for each kind's leftmost matches that pass validation."""
    return [
        (kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in PATTERNS.items()
        if re.search(prefilter, text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def _char_class(char: str) -> str:
    if char.isspace():
        return " "
    if unicodedata.category(char)[0] in "LM":
        return "X" if char.isupper() else "x"
    return "d" if char.isdecimal() else char if char.isascii() else "~"


def _shape_features(shape: str, cue: str) -> list[str]:
    trimmed = _TRIMMED_SPAN_PATTERN.search(shape)
    if trimmed is None:
        return [f"symbols={shape[0]}"]
    return [
        f"shape={trimmed[0]}",
        f"outline={re.sub('d+', 'd', trimmed[0])}",
        f"classes={''.join(sorted(set(trimmed[0])))}",
        f"digits={min(shape.count('d'), 24)}",
        f"after={shape[trimmed.end() :][:1]}",
        f"cue={cue}",
    ]


class ShapeTokenizer:
    """Whitespace tokenizer. A token's shape has one symbol per digit or character-class run."""

    def __init__(self):
        classes = "".join(_char_class(chr(code_point)) for code_point in range(1 << 16))
        self._classes = np.frombuffer(classes.encode(), np.uint8)
        self._scanner = WordScanner()
        cues = self._scanner.scan(list(CUE_WORDS.values()))
        self._cue_hashes, first_indices = np.unique(
            cues.hashes().view(np.int64), return_index=True
        )
        self._cue_numbers = cues.owners[first_indices] + 1

    def _cues(self, texts: Sequence[str], starts: np.ndarray) -> np.ndarray:
        words = self._scanner.scan(texts)
        matched, cue_indices = lookup_hashes(
            self._cue_hashes, words.hashes().view(np.int64)
        )
        cues = np.zeros(len(starts), np.int64)
        cues[np.searchsorted(starts, words.starts[matched], "right") - 1] = (
            self._cue_numbers[cue_indices]
        )
        return cues

    def tokenize(
        self, texts: Sequence[str]
    ) -> tuple[PackedSequences, np.ndarray, np.ndarray, np.ndarray]:
        """Return one sequence per line, the token start and end offsets, and each text's offset."""
        code_points, text_offsets = to_code_points(texts)
        classes = self._classes.take(code_points, mode="clip")
        starts, ends = runs(classes != ord(" "))
        lengths = np.diff(
            np.searchsorted(starts, np.flatnonzero(code_points == ord("\n"))), prepend=0
        )

        symbols = classes[
            (np.diff(classes, prepend=np.uint8(32)) != 0) | (classes == ord("d"))
        ]
        shape_offsets = np.append(0, np.flatnonzero(symbols == ord(" ")) + 1)
        buffers = [None, pa.py_buffer(shape_offsets), pa.py_buffer(symbols)]
        shapes = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()

        shape_names = shapes.dictionary.to_pylist()
        cue_names = ["", *CUE_WORDS]
        pair_ids = (
            self._cues(texts, starts) * len(shape_names) + shapes.indices.to_numpy()
        )
        token_types = pa.array(pair_ids).dictionary_encode()
        pairs = (
            divmod(pair_id, len(shape_names))
            for pair_id in token_types.dictionary.to_pylist()
        )
        features = [
            _shape_features(shape_names[s].rstrip(" "), cue_names[c]) for c, s in pairs
        ]
        return (
            PackedSequences(token_types.indices.to_numpy(), lengths, features),
            starts,
            ends,
            text_offsets,
        )


@dataclass(frozen=True)
class PiiTagger:
    """BIO tagger. Label 0 is outside; kind ``k`` uses ``2k + 1`` (begin) and ``2k + 2`` (inside)."""

    kinds: tuple[str, ...]
    crf: Crf

    def tag(self, tokenizer: ShapeTokenizer, texts: Sequence[str]) -> list[list[tuple]]:
        """Return each text's ``kind, start, end`` spans, with surrounding punctuation trimmed."""
        sequences, starts, ends, text_offsets = tokenizer.tokenize(texts)
        labels = self.crf.viterbi(sequences)
        kind_ids = (labels - 1) // 2
        is_continuation = (
            (labels > 0) & (labels % 2 == 0) & (np.diff(kind_ids, prepend=-1) == 0)
        )
        for first in sequences.steps[:1]:
            is_continuation[sequences.order[first]] = False
        first_tokens = np.flatnonzero((labels > 0) & ~is_continuation)
        last_tokens = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        text_indices = np.searchsorted(text_offsets, starts[first_tokens], "right") - 1

        spans: list[list[tuple]] = [[] for _ in texts]
        for text_index, first, last in zip(text_indices, first_tokens, last_tokens):
            offset = text_offsets[text_index]
            if trimmed := _TRIMMED_SPAN_PATTERN.search(
                texts[text_index], starts[first] - offset, ends[last] - offset
            ):
                spans[text_index].append((self.kinds[kind_ids[first]], *trimmed.span()))
        return spans


def train_tagger(examples: DataFrame, *, max_examples: int = 5000) -> PiiTagger:
    """Train on at most ``max_examples`` rows of short ``text`` and ``spans`` (kind, start, end).

    Offsets are in code points. Null texts and null spans are treated as empty. A tagger trained
    without any spans predicts none.
    """
    shuffled = examples.select(sanitized_text(), "spans").orderBy(
        xxhash64("text", "spans")
    )
    rows = shuffled.limit(max_examples).collect()
    sequences, starts, ends, text_offsets = ShapeTokenizer().tokenize(
        [row.text for row in rows]
    )
    spans = [
        (span["kind"], offset + span["start"], offset + span["end"])
        for offset, row in zip(text_offsets, rows)
        for span in row.spans or ()
        if span and None not in tuple(span)
    ]
    kinds = tuple(sorted({kind for kind, _, _ in spans}))
    labels = np.zeros(len(starts), np.int64)
    for kind, start, end in spans:
        span_labels = labels[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
        ]
        span_labels[:] = 2 * kinds.index(kind) + 2
        span_labels[:1] -= 1
    return PiiTagger(kinds, train_crf(sequences, labels, 2 * len(kinds) + 1))


def _merge_spans(
    pattern_spans: list[tuple], tagged_spans: list[tuple], kinds: list[str]
) -> list[tuple]:
    """Return all pattern spans plus tagged spans that overlap none, sorted by ``kinds``, then start."""
    intervals = sorted(span[1:] for span in pattern_spans)
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    non_overlapping = [
        span
        for span in tagged_spans
        if max_ends[bisect_left(intervals, span[2:])] <= span[1]
    ]
    spans = [(*span, False) for span in pattern_spans] + [
        (*span, True) for span in non_overlapping
    ]
    return sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame, tagger: PiiTagger, *, redact: bool = False
) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` of each row of ``docs``, in a single scan.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``learned``
    flag. All ``PATTERNS`` matches are included, plus the tagger's spans that overlap none of them.
    Spans are sorted by kind (``PATTERNS`` kinds first), then by start. With ``redact``, the output
    also includes ``text``, with each span replaced by its kind, e.g. ``[EMAIL]``.

    Null text is treated as empty and has no spans. Rows are processed independently of their ids.
    """
    kinds = [*PATTERNS, *tagger.kinds]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ShapeTokenizer()
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            predictions = tagger.tag(tokenizer, texts)
            spans = [
                _merge_spans(find_pattern_spans(t), tagged, kinds)
                for t, tagged in zip(texts, predictions)
            ]
            columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            if redact:
                columns["text"] = pa.array(
                    map(_redact_spans, texts, spans), pa.string()
                )
            yield pa.record_batch(columns)

    span_type = "struct<kind: string, start: int, end: int, learned: boolean>"
    schema = f"doc_id bigint, spans array<{span_type}>"
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(scan_batches, schema + (", text string" if redact else ""))

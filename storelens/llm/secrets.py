"""Secret scan: known patterns, and a linear-chain conditional random field.

The patterns find assignments to names such as ``password``, access keys and
long hexadecimal strings. The random field finds secrets that they miss. It tags
tokens as beginning a secret, continuing one or lying outside, from each
token's shape, the words beside it and how the file looks, and Viterbi decoding
picks the best tags. Its weights are fitted to the places that the patterns find in at
most ``SAMPLE`` documents, and to altered copies of these that no pattern matches:
other names, other quotes, values cut into groups or of other characters.

Every token of a text is tagged. Most are outside a secret whatever the tags
beside them are, which their scores show at once; only the tokens between those
need Viterbi's steps, which they take together for many texts. The tags are the same
as those of a run over each whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from storelens.llm.batches import map_slices, read_table

#: Documents that the random field is fitted on, at most, chosen by a hash of their id.
SAMPLE = 5_000
#: Kinds of secrets in the order of the report; the last is the random field's.
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Tokens end at spaces, quotes, brackets, commas, colons and equals signs, which may close one.
_TOKEN = re.compile(r"""<?[^\s"'`,:;=()\[\]{}<>]+=*>?|=+""")
_OUTSIDE, _BEGIN, _INSIDE = range(3)
#: Scores between two texts: surely outside, and no secret continues there.
_GAP = np.array([[np.inf, 0, -np.inf]], np.float32)
#: Rows of weights; features share them by hash. Row 0 stands for no feature and stays 0.
_ROWS = 1 << 16
#: The random field is fitted on runs of so many tokens, so many at a time.
_RUN, _BATCH = 64, 256
_PASSES, _LEAST_STEPS = 8, 300
#: Altered copies of each assignment, the text kept on either side, and names that they may have.
_COPIES, _AROUND = 3, 200
_OTHER_NAMES = ("pwd", "pass", "key", "auth", "credential", "private", "login", "pin", "clientSecret", "signingKeyId")
#: What names of secrets contain; a token with one of these counts as such a name.
_NAME_PART = re.compile("pass|pwd|secret|token|key|auth|cred|private|login|pin|sign|code")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Tokens whose scores a task remembers.
_REMEMBERED = 1 << 18

Span = tuple[str, int, int]


def known_secrets(text: str) -> list[Span]:
    """``(kind, start, end)`` of every place that a pattern matches."""
    lower = text.lower()
    found = []
    if any(name in lower for name in _NAMES):
        found += [("assign", *match.span()) for match in _ASSIGN.finditer(text) if len(match[2]) >= 12]
    found += [("access", *match.span()) for match in _ACCESS.finditer(text)]
    found += [("hex", *match.span()) for match in _HEX.finditer(text)]
    return found


class _Classes(dict):
    """Each character's class: a lower-case, A upper-case, 0 digit, - joining, w other word character, ? the rest."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        if character in "-_+/=.":
            found = "-"
        elif character.isascii() and character.isalnum():
            found = "0" if character.isdigit() else "a" if character.islower() else "A"
        else:
            found = "w" if character.isalnum() else "?"
        self[code] = found
        return found


_CLASSES = _Classes()
_DIGITS = dict.fromkeys(range(ord("0"), ord("9") + 1), "0")
_NAME_FEATURE = "name"
_EDGES = "\"'`,;:.()[]{}<>"


def _shape(token: str, named: bool) -> tuple[str, bool, bool, int]:
    """A token's character classes, whether it is hexadecimal or names a secret, and its variety."""
    core = token.strip(_EDGES)
    variety = 10 * len(set(core)) // max(1, len(core))
    if core.isalpha():
        classes = "a" * len(core) if core.isascii() and core.islower() else core.translate(_CLASSES)
        return classes, not core.strip("abcdef"), named, variety
    return core.translate(_CLASSES), bool(core) and not core.strip("0123456789abcdef"), False, variety


def _rows(names: list[str]) -> list[int]:
    return [1 + xxh3_64_intdigest(name) % (_ROWS - 1) for name in names]


@lru_cache(maxsize=1 << 16)
def _shape_rows(shape: tuple[str, bool, bool, int]) -> tuple[int, ...]:
    """Rows of a token's own six features."""
    classes, is_hex, is_name, variety = shape
    turns = len(re.findall("[aA]0|0[aA]", classes))
    kinds = "".join(sorted(set(classes) - {"w"}))
    return tuple(_rows([
        f"length {min(len(classes) // 4, 12)}", f"kinds {kinds}", f"turns {min(turns, 8)}", f"variety {variety}", _NAME_FEATURE if is_name else f"hex {is_hex}", "any",
    ]))


def _context_rows(word: str, named: bool) -> list[int]:
    """Rows of the features that a token gives to the next token, the one after that and the one before."""
    plain = "a name of secrets" if named else word if word.isalpha() else word.translate(_DIGITS)
    return _rows([f"before 0 {plain}", f"before 1 {plain}", f"after {word}"])


def _start(token: str) -> tuple[str, bool]:
    """How a token starts, in lower case, and whether that names a secret."""
    word = token[:12].lower()
    return word, _NAME_PART.search(word) is not None


def _token_rows(token: str) -> list[int]:
    word, named = _start(token)
    return [*_shape_rows(_shape(token, named)), *_context_rows(word, named)]


def _file_rows(text: str) -> list[int]:
    return _rows([f"file assigns {min(text.count(' = '), 3)}", f"file braces {'{' in text}"])


class _TokenScores:
    """Four rows of scores by token: its own, and what it adds to the tokens beside it.

    New tokens are scored together; of their own features there are far fewer
    combinations than tokens."""

    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights
        self._shapes: dict[tuple, int] = {}
        self._shape_scores = np.zeros((0, 3), np.float32)
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._scores = np.zeros((1024, 4, 3), np.float32)

    def learn(self, tokens: set[str]) -> None:
        """Make sure that all of the tokens are known."""
        new = tokens.difference(self._places)
        if not new:
            return
        if len(self._places) >= _REMEMBERED:
            self._forget()
            new = tokens
        new = list(new)
        starts = list(map(_start, new))
        shapes = [_shape(token, named) for token, (_, named) in zip(new, starts, strict=True)]
        unseen = list(set(shapes).difference(self._shapes))
        if unseen:
            self._shapes.update(zip(unseen, range(len(self._shapes), len(self._shapes) + len(unseen)), strict=True))
            own = self._weights[np.array([_shape_rows(shape) for shape in unseen])].sum(axis=1)
            self._shape_scores = np.concatenate([self._shape_scores, own])
        start, end = len(self._places), len(self._places) + len(new)
        if end > len(self._scores):
            self._scores = np.concatenate([self._scores, np.zeros((end, 4, 3), np.float32)])
        self._scores[start:end, 0] = self._shape_scores[[self._shapes[shape] for shape in shapes]]
        self._scores[start:end, 1:] = self._weights[np.array([_context_rows(*start) for start in starts])]
        self._places.update(zip(new, range(start, end), strict=True))

    def of(self, tokens: list[str]) -> np.ndarray:
        return self._scores[np.fromiter(map(self._places.__getitem__, tokens), np.int64, len(tokens))]


class RandomField:
    """Feature weights for each tag, and weights of one tag after another."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves
        self._known: _TokenScores | None = None

    def learn(self, tokens: set[str]) -> None:
        """Score new tokens; doing so for many texts at once saves time."""
        if self._known is None:
            self._known = _TokenScores(self.weights)
        self._known.learn(tokens)

    def scores(self, text: str, tokens: list[str]) -> np.ndarray:
        """Each token's score for each tag. The tokens are known, see ``learn``."""
        parts = self._known.of(tokens)
        scores = parts[:, 0] + self.weights[_file_rows(text)].sum(axis=0)
        scores[1:] += parts[:-1, 1]
        scores[2:] += parts[:-2, 2]
        scores[:-1] += parts[1:, 3]
        return scores

    def best_tags(self, scores: np.ndarray) -> list[int]:
        """The best tags by Viterbi's algorithm; the tags around the tokens are outside."""
        return self.tag_runs(scores, np.array([0]), np.array([len(scores)])).tolist()

    def tag_runs(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``best_tags`` of many runs of tokens, which take each step together. Tokens in no run are outside."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        steps = [starts[:count] + i for i, count in enumerate(np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))))]
        back, tags = np.zeros(scores.shape, np.int8), np.zeros(len(scores), np.int8)
        best = self.moves[_OUTSIDE] + scores[starts]
        for at in steps[1:]:
            paths = best[: len(at), :, None] + self.moves
            back[at] = paths.argmax(axis=1)
            best[: len(at)] = paths.max(axis=1) + scores[at]
        tags[starts + lengths - 1] = (best + self.moves[:, _OUTSIDE]).argmax(axis=1)
        for at in reversed(steps[1:]):
            tags[at - 1] = back[at, tags[at]]
        return tags

    def decode(self, scores: np.ndarray) -> dict[int, int]:
        """The tags of ``best_tags`` other than outside, by place.

        A token is surely outside if that tag gains over both others with the
        least favourable tags beside it. Where the next token continued the
        secret, it then begins one. Rows of ``_GAP`` part texts from each other.
        """
        moves, sure = self.moves, np.ones(len(scores), bool)
        turned = np.append(scores[1:, _BEGIN] - scores[1:, _INSIDE], np.inf)
        for tag in (_BEGIN, _INSIDE):
            before = (moves[:, _OUTSIDE] - moves[:, tag]).min()
            after = (moves[_OUTSIDE, :_INSIDE] - moves[tag, :_INSIDE]).min()
            cut = moves[_OUTSIDE, _BEGIN] - moves[tag, _INSIDE] + (moves[_BEGIN] - moves[_INSIDE]).min() + turned
            sure &= scores[:, _OUTSIDE] - scores[:, tag] + before + np.minimum(after, cut) > 0
        edges = np.flatnonzero(np.diff(sure, prepend=True, append=True))
        tags = self.tag_runs(scores, edges[::2], edges[1::2] - edges[::2])
        places = np.flatnonzero(tags)
        return dict(zip(places.tolist(), tags[places].tolist(), strict=True))

    def gradient(self, rows: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the tags' log-likelihood, by the forward-backward algorithm over
        many runs at once. ``tags`` also has the known tag before and after each run."""
        scores = self.weights[rows].sum(axis=2)
        scores[rows[:, :, 0] == 0] = (0, -50, -50)  # filled up
        odds, moves, one = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(self.moves), np.eye(3)
        ahead, behind = np.empty_like(odds), np.empty_like(odds)
        last, coming = one[tags[:, 0]], one[tags[:, -1]]
        for i in range(_RUN):
            last = (last @ moves) * odds[:, i]
            ahead[:, i] = last = last / last.sum(axis=1, keepdims=True)
            behind[:, -1 - i] = coming = coming @ moves.T
            coming = coming * odds[:, -1 - i]
            coming /= coming.sum(axis=1, keepdims=True)
        chance = ahead * behind
        wrong = one[tags[:, 1:-1]] - chance / chance.sum(axis=2, keepdims=True)
        before = np.concatenate([one[tags[:, :1]], ahead], axis=1)
        after = np.concatenate([odds * behind, one[tags[:, -1:]]], axis=1)
        pairs = before[..., None] * moves * after[:, :, None]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        steps = np.einsum("rip,riq->pq", one[tags[:, :-1]], one[tags[:, 1:]]) - pairs.sum(axis=(0, 1))
        flat, width = rows.ravel(), rows.shape[2]
        slope = [np.bincount(flat, np.repeat(wrong[..., tag].ravel(), width), _ROWS) for tag in range(3)]
        return np.stack(slope, axis=1).astype(np.float32), steps


def _values(text: str) -> list[tuple[int, int]]:
    """Where the secrets that the patterns find stand in a text, without the names they are assigned to."""
    return [(_ASSIGN.match(text, start).start(2) if kind == "assign" else start, end) for kind, start, end in known_secrets(text)]


def altered(text: str, random: Random) -> list[tuple[str, list[tuple[int, int]]]]:
    """Copies of a text's assignments with their surroundings, changed so that
    patterns may miss them, and where the values stand. Some hold two in a row."""
    copies = []
    for match in _ASSIGN.finditer(text) if any(name in text.lower() for name in _NAMES) else ():
        if len(match[2]) < 12:
            continue
        copy, values = text[max(0, match.start() - _AROUND) : match.start()], []
        quotes = random.choice((('"', '"'), ("'", "'"), ("<", ">"), ("", "")))
        sign = random.choice((" = ", ": ", "=", " ", '":'))
        for _ in range(random.choice((1, 1, 2))):
            value = _altered_value(match[2], random)
            copy += (", " if values else "") + random.choice((match[1], *_OTHER_NAMES)) + sign + quotes[0]
            values.append((len(copy), len(copy) + len(value)))
            copy += value + quotes[1]
        copies.append((copy + text[match.end() : match.end() + _AROUND], values))
    return copies


def _altered_value(value: str, random: Random) -> str:
    """The value in groups, or one of other characters."""
    if random.random() < 0.5:
        size = random.randrange(4, 9)
        return random.choice("-._~").join(value[i : i + size] for i in range(0, len(value), size))
    both = _LETTERS + _LETTERS.upper()
    letters = random.choice((_LETTERS, both, both + "0123456789" * 2, _LETTERS + "0123456789!#$%*~-_"))
    made = "".join(random.choices(letters, k=random.randrange(14, 44)))
    return made if not _NAME_PART.search(made.lower()) else _altered_value(value, random)  # it would teach that names are secrets


def _examples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and tags of all runs of tokens in the texts and their altered copies."""
    known: dict[str, list[int]] = {}
    random = Random(5)
    samples = [(text, _values(text)) for text in texts] + [copy for text in texts for _ in range(_COPIES) for copy in altered(text, random)]
    all_rows, all_tags = [np.zeros((0, _RUN, 11), np.int32)], [np.zeros((0, _RUN + 2), np.int8)]
    for text, values in samples:
        matches = list(_TOKEN.finditer(text))
        if not matches:
            continue
        own = np.array([known.get(m[0]) or known.setdefault(m[0], _token_rows(m[0])) for m in matches], np.int32)
        runs = -(-len(own) // _RUN)
        rows, tags = np.zeros((runs * _RUN, 11), np.int32), np.zeros(runs * _RUN + 2, np.int8)
        rows[: len(own), :6], rows[: len(own), 9:] = own[:, :6], _file_rows(text)
        rows[1 : len(own), 6], rows[2 : len(own), 7], rows[: len(own) - 1, 8] = own[:-1, 6], own[:-2, 7], own[1:, 8]
        starts, ends = np.array([m.span() for m in matches]).T
        for start, end in values:
            inside = np.flatnonzero((starts < end) & (start < ends))
            if len(inside) and not tags[inside + 1].any():
                tags[inside + 1] = _INSIDE
                tags[inside[0] + 1] = _BEGIN
        all_rows.append(rows.reshape(runs, _RUN, 11))
        all_tags.append(np.lib.stride_tricks.sliding_window_view(tags, _RUN + 2)[::_RUN])
    return np.concatenate(all_rows), np.concatenate(all_tags)


def fit(texts: list[str]) -> RandomField:
    """Fit the weights to the places that the patterns find in the texts, also altered."""
    rows, tags = _examples(texts)
    field = RandomField(np.zeros((_ROWS, 3), np.float32), np.zeros((3, 3)))
    field.moves[_OUTSIDE, _INSIDE] = -20  # a secret has a beginning
    field.weights[_rows([_NAME_FEATURE]), _OUTSIDE] = 12  # the name of a secret is not one
    squares, move_squares = np.full((_ROWS, 3), 1e-8, np.float32), np.full((3, 3), 1e-8)
    order, batches = np.random.default_rng(5), -(-len(rows) // _BATCH)
    for _ in range(max(_PASSES, -(-_LEAST_STEPS // batches)) if batches else 0):
        for part in np.array_split(order.permutation(len(rows)), batches):
            slope, steps = field.gradient(rows[part], tags[part])
            slope[0] = steps[_OUTSIDE, _INSIDE] = 0
            squares += slope**2
            move_squares += steps**2
            field.weights += 0.1 * slope / np.sqrt(squares)
            field.moves += 0.1 * steps / np.sqrt(move_squares)
    return field


def _covered(text: str, start: int, end: int, known: list[Span]) -> bool:
    """Whether the patterns' spans leave no letter or digit of the token."""
    near = [(s, e) for _, s, e in known if s < end and start < e]
    return bool(near) and not any(text[i].isalnum() and not any(s <= i < e for s, e in near) for i in range(start, end))


def find_secrets(text: str, field: RandomField) -> list[Span]:
    """All spans of a text, by place and then kind. The random field adds the
    tokens that no pattern covers."""
    return find_all([text], field)[0]


def find_all(texts: list[str], field: RandomField) -> list[list[Span]]:
    """``find_secrets`` of many texts, whose tokens are tagged together."""
    tokens = [_TOKEN.findall(text) for text in texts]
    field.learn(set().union(*tokens))
    tags: list[dict[int, int]] = [{} for _ in texts]
    starts = np.cumsum([0] + [len(own) + 1 for own in tokens])
    scores = [part for text, own in zip(texts, tokens, strict=True) for part in (field.scores(text, own), _GAP)]
    for at, tag in field.decode(np.concatenate(scores)).items():
        row = int(np.searchsorted(starts, at, "right")) - 1
        tags[row][at - int(starts[row])] = tag
    return [_spans(text, own) for text, own in zip(texts, tags, strict=True)]


def _spans(text: str, tags: dict[int, int]) -> list[Span]:
    known = known_secrets(text)
    added: list[Span] = []
    last = -2
    for at, match in enumerate(_TOKEN.finditer(text)) if tags else ():
        if at not in tags or _covered(text, *match.span(), known):
            continue
        if tags[at] == _INSIDE and last == at - 1:
            added[-1] = ("model", added[-1][1], match.end())
        else:
            added.append(("model", *match.span()))
        last = at
    return sorted(known + added, key=lambda span: (span[1], KINDS.index(span[0])))


def train(documents: DataFrame) -> RandomField:
    """Fit the random field on a bounded sample of the documents, in one task."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = docs.join(chosen, "doc_id").where("text is not null").dropDuplicates(["doc_id"])

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        texts = [text for _, text in sorted(row for columns in slices for row in zip(*columns, strict=True))]
        field = fit(texts)
        yield [field.weights.tobytes()], [field.moves.ravel().tolist()]

    rows = map_slices(sample.select("doc_id", "text").coalesce(1), run, "weights binary, moves array<double>", rows=SAMPLE).collect()
    if not rows:
        return fit([])
    return RandomField(np.frombuffer(rows[0]["weights"], np.float32).reshape(-1, 3), np.reshape(rows[0]["moves"], (3, 3)))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Rows ``(doc_id, spans)``, one per document row.

    ``spans`` is an array of ``kind``, ``start`` and ``end`` in characters, the
    end exclusive, by place and then kind. Null and empty texts have none.
    Other columns are ignored.
    """
    field = train(documents)

    def run(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for ids, texts in slices:
            found = find_all([text or "" for text in texts], field)
            yield ids, [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in own] for own in found]

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_slices(rows, run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the folder's ``documents``: counts per
    pattern, a digest of the patterns' spans, and all spans as text."""
    found = scan_secrets(read_table(spark, folder, "documents"))

    def written(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = (F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS[:3])
    base = written("filter(spans, s -> s.kind <> 'model')")
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))

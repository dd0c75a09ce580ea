r"""Formatting conversations of typed content parts as training text, in SQL alone.

A turn is written as ``<turn>role<body>parts</turn>`` and a line break, with a line break between
parts. Text stands as it is, except that whatever looks like one of the template's tags gets one
more backslash after its ``<``: ``</turn>`` becomes ``<\/turn>``. Any other part becomes a
placeholder such as ``<image:2>``, numbered through the conversation, and an attachment record.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadline.functions.sql import case_when, exprs, literal, is_in, record
from leadline.llm.corpus import TEXT
from leadline.llm.spans import let, slices, span

PART_SCHEMA = (
    "STRUCT<kind: STRING, text: STRING, uri: STRING,"
    " width: INT, height: INT, seconds: DOUBLE, pages: INT>"
)

_TURN, _BODY, _END = map(literal, ["<turn>", "<body>", "</turn>\n"])
_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|body|(?:image|audio|document):\d+)>)"


class PartVisitor(ABC):
    """Builds one SQL expression from a method for each kind of part."""

    def visit(self, part: str) -> str:
        """A part without a kind is text, and one of an unknown kind is a document."""
        return case_when(
            (f"coalesce({part}.kind, 'text') = 'text'", self.text(part)),
            (f"{part}.kind = 'image'", self.image(part)),
            (f"{part}.kind = 'audio'", self.audio(part)),
            otherwise=self.document(part),
        )

    @abstractmethod
    def text(self, part: str) -> str:
        """The expression for a part with a ``text``."""

    @abstractmethod
    def image(self, part: str) -> str:
        """The expression for a part with a ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: str) -> str:
        """The expression for a part with a ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: str) -> str:
        """The expression for a part with a ``uri`` and ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Turns a part into escaped text, or into a reference and the tokens that it expands to.

    A missing or impossible size counts as one patch, one token or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: str) -> str:
        return self._flat("text", escape(f"coalesce({part}.text, '')"), "NULL", "NULL")

    def image(self, part: str) -> str:
        sides = (
            f"ceil({part}.{side} / {self.patch_pixels})" for side in ("width", "height")
        )
        return self._attached(
            "image", part, " * ".join(f"greatest({n}, 1)" for n in sides)
        )

    def audio(self, part: str) -> str:
        millis = f"try_cast(round({part}.seconds * 1000) AS INT)"
        frames = f"ceil(bigint({millis}) * {self.tokens_per_second} / 1000)"
        return self._attached("audio", part, f"greatest({frames}, 1)")

    def document(self, part: str) -> str:
        tokens = f"greatest({part}.pages, 1L) * {self.tokens_per_page}"
        return self._attached("document", part, tokens)

    def _attached(self, kind: str, part: str, tokens: str) -> str:
        return self._flat(kind, "NULL", f"{part}.uri", tokens)

    def _flat(self, kind: str, text: str, uri: str, tokens: str) -> str:
        fields = {
            "text": f"string({text})",
            "uri": f"string({uri})",
            "tokens": f"bigint({tokens})",
        }
        return record({"kind": literal(kind), **fields})


def escape(text: str) -> str:
    """The text with no tag of the template left in it."""
    return f"regexp_replace({text}, {literal('<' + _TAG_LOOKAHEAD)}, {literal(r'<\\')})"


def unescape(text: str) -> str:
    """The exact inverse of ``escape``."""
    return f"regexp_replace({text}, {literal(r'<\\' + _TAG_LOOKAHEAD)}, '<')"


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Turns with a plain ``text``, as turns whose ``parts`` are that one text."""
    part = f"CAST(('text', {TEXT}, NULL, NULL, NULL, NULL, NULL) AS {PART_SCHEMA})"
    return turns.selectExpr("conv_id", "turn", "role", f"array({part}) AS parts")


def format_conversations(
    turns: DataFrame,
    learned_roles: Collection[str] = ("assistant",),
    flattener: PartVisitor = PartFlattener(),
    segment_turns: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART``.

    Returns per conversation the ``text``, the ``loss_spans`` over the text parts of the learned
    roles, the ``attachments`` (number, kind, uri, tokens, and the span of the placeholder) and the
    sum of their tokens. A conversation is one value and has to fit in a task. For unbounded logs,
    ``segment_turns`` gives each run of so many turn numbers its own row and ``segment`` instead.

    Turns go by number, null last, then by role and parts; repeated rows are repeated turns. A null
    role, text or list of parts is empty, and rows with a null ``conv_id`` are one conversation.
    No text is ever shortened, other columns are ignored, and no turns give no rows.
    """
    segment = f"floor(turn / {segment_turns})" if segment_turns else "0L"
    conversation = "PARTITION BY conv_id, segment"
    so_far = f"OVER ({conversation} ORDER BY position, n ROWS UNBOUNDED PRECEDING)"
    parts = (
        turns.selectExpr(
            "conv_id",
            f"{segment} AS segment",
            "turn",
            "coalesce(role, '') AS role",
            "parts",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({conversation} ORDER BY turn NULLS LAST, role, parts) AS position",
            "greatest(array_size(parts), 1) AS n_parts",
        )
        .selectExpr("* EXCEPT (parts)", "posexplode_outer(parts) AS (place, part)")
        .selectExpr(
            "*", "coalesce(place, 0) AS n", f"{flattener.visit('part')} AS flat"
        )
        .selectExpr("* EXCEPT (part)", f"count(flat.tokens) {so_far} AS number")
    )
    fragments = parts.selectExpr(
        "*",
        f"if(n = 0, concat({_TURN}, {escape('role')}, {_BODY}), '\\n') AS opening",
        "coalesce(flat.text, concat('<', flat.kind, ':', number, '>')) AS body",
        f"if(n = n_parts - 1, {_END}, '') AS closing",
    ).selectExpr(
        "*",
        f"sum(length(opening) + length(body) + length(closing)) {so_far} - length(closing) AS stop",
    )
    place = span("stop - length(body)", "stop")
    attachment = (
        f"struct(number, flat.kind, flat.uri, flat.tokens, {place} AS placeholder)"
    )
    fragment = {
        "position": "position",
        "n": "n",
        "text": "concat(opening, body, closing)",
        "loss": f"if({is_in('role', learned_roles)} AND flat.text <> '', {place}, NULL)",
        "attachment": f"if(flat.tokens IS NULL, NULL, {attachment})",
    }
    return (
        fragments.groupBy("conv_id", "segment")
        .agg(
            *exprs(
                f"sort_array(collect_list({record(fragment)})) AS fragments",
                "coalesce(sum(flat.tokens), 0) AS attachment_tokens",
            )
        )
        .selectExpr(
            "conv_id",
            *(["segment"] if segment_turns else []),
            "array_join(fragments.text, '') AS text",
            "array_compact(fragments.loss) AS loss_spans",
            "array_compact(fragments.attachment) AS attachments",
            "attachment_tokens",
        )
    )


def parse_turns(text: str) -> str:
    """The array of each turn's ``role`` and ``text``, parsed from formatted text alone."""
    halves = f"split(substring(written, length({_TURN}) + 1), {_BODY})"
    turn = record({"role": unescape("halves[0]"), "text": unescape("halves[1]")})
    each = f"array_remove(split({text}, {_END}), '')"
    return f"transform({each}, written -> {let('halves', halves, turn)})"


def extract_loss_text(text: str, loss_spans: str) -> str:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return f"array_join(transform({slices(text, loss_spans)}, said -> {unescape('said')}), '')"

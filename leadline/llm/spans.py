"""SQL expressions for text spans: structs of ``start`` and exclusive ``end`` code point offsets."""


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, evaluating it once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def span(start: str, end: str) -> str:
    """Build a span struct from start and end offsets."""
    return f"named_struct('start', int({start}), 'end', int({end}))"


def slices(text: str, spans: str) -> str:
    """Extract the substring covered by each span, as an array.

    Seeking in UTF-8 requires a scan from the start, so the text is sliced as fixed-width UTF-32.
    Each slice is prefixed with a byte order mark so that decoding does not strip one from the text.
    """
    slice_bytes = "substring(wide, 4 * part.start + 1, 4 * (part.end - part.start))"
    decoded_slices = f"transform({spans}, part -> decode(concat(X'0000FEFF', {slice_bytes}), 'UTF-32'))"
    return let("wide", f"encode({text}, 'UTF-32')", decoded_slices)


def span_gaps(text: str, spans: str) -> str:
    """Return the gaps before, between and after ``spans``, which may be adjacent or overlap."""
    gap_starts = f"concat(array(0), sort_array({spans}.end))"
    gap_ends = f"concat(sort_array({spans}.start), array(length({text})))"
    gaps = f"zip_with({gap_starts}, {gap_ends}, (after, before) -> {span('after', 'before')})"
    return f"filter({gaps}, (gap, n) -> gap.start < gap.end OR n IN (0, size({spans})))"

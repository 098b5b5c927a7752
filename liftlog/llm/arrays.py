"""SQL expression builders for array columns, used by operators that run entirely in the JVM."""

from __future__ import annotations

_BLOCK = 128


def sql_string_literal(text: str) -> str:
    """Return a SQL string literal for arbitrary text."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body`, evaluating it once even if it is used inside a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def exclusive_scan(values: str, step: str) -> str:
    """Build an exclusive prefix scan over an integer array, starting from 0.

    `step` is a SQL expression over the accumulator `so_far` and the current element `item`.
    Appending to a SQL array copies it, so long arrays are processed in blocks.
    """

    def scan_left(items: str, initial: str, step_expr: str) -> str:
        next_value = let("so_far", "element_at(trail, -1)", step_expr)
        return f"aggregate({items}, array({initial}), (trail, item) -> trail || array({next_value}))"

    blocks = f"transform(sequence(0, size(items), {_BLOCK}), at -> slice(items, at + 1, {_BLOCK}))"
    block_prefixes = scan_left(
        "blocks", "0", f"aggregate(item, so_far, (so_far, item) -> {step})"
    )
    block_scan = f"slice({scan_left('block', 'before[b]', step)}, 1, size(block))"
    flattened = f"flatten(transform(blocks, (block, b) -> {block_scan}))"
    return let(
        "items", values, let("blocks", blocks, let("before", block_prefixes, flattened))
    )


def part_offsets(parts: str) -> str:
    """Build an expression for each string's offsets in the concatenation of the named array.

    `start` and `end` count code points. `byte_start` and `byte_end` count UTF-8 bytes, which lets
    `slice_utf8` extract a part without scanning the preceding text.
    """
    starts = exclusive_scan(
        f"transform({parts}, part -> length(part))", "so_far + item"
    )
    byte_starts = exclusive_scan(
        f"transform({parts}, part -> octet_length(part))", "so_far + item"
    )
    offsets = f"""transform({parts}, (part, p) -> named_struct(
        'start', starts[p], 'end', starts[p] + length(part),
        'byte_start', byte_starts[p], 'byte_end', byte_starts[p] + octet_length(part)))"""
    return let("starts", starts, let("byte_starts", byte_starts, offsets))


def slice_utf8(utf8: str, byte_start: str, byte_end: str) -> str:
    """Build an expression that decodes the text between two byte offsets of a binary value."""
    return f"CAST(substring({utf8}, {byte_start} + 1, {byte_end} - {byte_start}) AS STRING)"

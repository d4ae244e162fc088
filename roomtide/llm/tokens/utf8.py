"""Incremental UTF-8 decoding, for streams where a token can end partway through a character."""

from __future__ import annotations

# Well-formed UTF-8 (Unicode, table 3-7): lead bytes and the valid ranges of their continuation bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_VALID_SEQUENCES = [
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
]
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: continuations for leads, continuations in _VALID_SEQUENCES for lead in leads
}
_MAX_PENDING_BYTES = 3


class IncrementalUtf8Decoder:
    """Emit each character as soon as it is complete, replacing malformed input with U+FFFD.

    The state is the ranges of the expected continuation bytes. It depends only on the last three bytes, so
    only those are scanned, and everything before the incomplete character is decoded in one call.
    """

    def __init__(self):
        self._open = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any incomplete trailing character."""
        data = self._open + chunk
        expected, num_pending = (), 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                num_pending = num_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                num_pending = 1
        boundary = len(data) - num_pending if expected else len(data)
        self._open = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Reset the decoder for reuse, returning U+FFFD if the input ended mid-character."""
        pending, self._open = self._open, b""
        return "�" if pending else ""

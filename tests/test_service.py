from __future__ import annotations

import io
import json
import urllib.error
import urllib.parse
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import rows
from weekmart.schemas import RAW_STATS
from weekmart.session import register_pickle_by_value
from weekmart.sources.endpoint import split_json_array

register_pickle_by_value(__name__)


class FakeResponse(io.BytesIO):
    status = 200


class BrokenResponse(FakeResponse):
    def read(self, size=-1):
        if block := super().read(size):
            return block
        raise ConnectionResetError


def fake_urlopen(request_log_dir, url, timeout):
    """Stub ``urlopen`` with synthetic responses, logging each request to a file in ``request_log_dir``."""
    (request_log_dir / uuid.uuid4().hex).write_text(url)
    body = json.dumps(
        [{"lti_user_id": f"я{i}", "is_correct": 1} for i in range(500)]
    ).encode()
    match urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["start"]:
        case ["2024-01-01"]:
            return FakeResponse(body)
        case ["2024-01-08"]:
            return FakeResponse(b"[]")
        case ["2024-01-15"]:
            return FakeResponse(body[:-1])
        case ["2024-01-22"]:
            return BrokenResponse(body)
        case ["2024-01-29"]:
            raise urllib.error.HTTPError(url, 503, "busy", None, None)
    raise TimeoutError(timeout)


def fake_urlopen_edge_cases(url, timeout):
    """Stub ``urlopen`` with synthetic edge cases: an oversized record, deep nesting and invalid UTF-8."""
    match urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["start"]:
        case ["2024-01-01"]:
            return FakeResponse(
                b'\xef\xbb\xbf[{}, {"passback_params": "'
                + b"x" * 40_000_000
                + b'"}, {}]'
            )
        case ["2024-01-08"]:
            return FakeResponse(b"[" * 200_000)
    return FakeResponse(b'[{"lti_user_id": "\xff"}]')


def parse_chunks(chunks) -> list | None:
    try:
        arrays = [json.loads(chunk) for chunk in chunks]
    except ValueError:
        return None
    return sum(arrays, []) if all(isinstance(array, list) for array in arrays) else None


JSON_VALUES = st.recursive(
    st.none() | st.integers() | st.text('a,][}{"\\ '),
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(st.text("k,}"), values, max_size=3),
    max_leaves=5,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    items=st.lists(
        JSON_VALUES | st.dictionaries(st.text("k,}{"), JSON_VALUES, max_size=2)
    ),
    indent=st.sampled_from([None, 1]),
    chunk_bytes=st.integers(1, 40),
    position=st.floats(0, 1),
    damage=st.sampled_from(["", "", ",", "]", "[", "}", "{", '"', "\\", "x"]),
    dropped=st.sampled_from([0, 0, 1, 1000]),
)
def test_chunked_parse_matches_full_response_parse(
    items, indent, chunk_bytes, position, damage, dropped
):
    text = json.dumps(items, indent=indent)
    offset = int(position * len(text))
    text = text[:offset] + damage + text[offset + dropped :]
    assert parse_chunks(
        split_json_array(io.BytesIO(text.encode()), chunk_bytes)
    ) == parse_chunks([text])

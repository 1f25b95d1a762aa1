"""Pure-Python reference for locating a finding's markup in its saved page."""

import re

from tests.support.plain_markup import decode_file
from tests.support.plain_model import strip


def finding_locations(
    findings: list[dict], saved_pages: dict[str, bytes]
) -> set[tuple]:
    expected = set()
    for row in findings:
        path = strip(row.get("html_file_path"))
        content = saved_pages.get(path) if path else None
        page = decode_file(content or b"")
        markup = re.sub("\r\n?", "\n", row.get("affected_html_elements") or "")
        tags = set(re.findall("<[A-Za-z][^>]*>", markup))
        offsets = [page.index(tag) for tag in tags if tag in page]
        line_number = page.count("\n", 0, min(offsets)) + 1 if offsets else None
        expected.add(
            (row["id"], content is not None, len(tags), len(offsets), line_number)
        )
    return expected

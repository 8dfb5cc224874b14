"""Map Unicode code points to scripts (writing systems)."""

from functools import cache

import numpy as np

from starcart.llm.characters import (
    CODE_POINTS,
    letter_table,
    combining_mark_code_points,
)

# Inclusive Unicode code point ranges by script. Letters outside these ranges map to "Other".
SCRIPT_RANGES = {
    "Latin": ((0x41, 0x36F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F), (0xA640, 0xA69F)),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Oriya": ((0xB00, 0xB7F),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Sinhala": ((0xD80, 0xDFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Lao": ((0xE80, 0xEFF),),
    "Tibetan": ((0xF00, 0xFFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
SCRIPTS = ("None", "Other", *SCRIPT_RANGES)


@cache
def script_table() -> np.ndarray:
    """Return a lookup table from code point to ``SCRIPTS`` index (0 for non-word characters)."""
    script_ids = np.zeros(CODE_POINTS, np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            script_ids[first : last + 1] = SCRIPTS.index(name)
    table = np.where(
        letter_table(), np.maximum(script_ids, SCRIPTS.index("Other")), 0
    ).astype(np.uint8)
    marks = combining_mark_code_points()
    table[marks] = script_ids[marks]
    return table

"""Regular expressions that define the dump, link and export formats.

They run inside the JVM through ``regexp_extract_all`` and friends, so they use
Java syntax.  ``(?s)`` lets ``.`` cross line separators such as U+2028 that may
occur inside one physical line.
"""

# One page element: the shortest match of <page>...</page>, left to right.
PAGE = r"(?s)<page>(.*?)</page>"

# The title element of a page; a page's title is its last one.
TITLE = r"(?s)<title>(.*?)</title>"

# Every text element of a page, from '<text' to the next '</text>', attributes
# included: the indexed text.
TEXT_ELEMENT = r"(?s)<text(.*?)</text>"

# The content of the first text element: after its opening tag's '>' up to the
# next '</text'.
BODY = r"(?s)<text[^>]*>(.*?)</text"

# A word: a maximal run of ASCII letters.  Everything else separates words.
WORD = r"[A-Za-z]+"

# Letter runs and the runs between them; together they cover a text exactly.
RUNS = r"[A-Za-z]+|[^A-Za-z]+"

# A wiki link [[target]].  The target may hold single ']' characters.  The
# possessive quantifiers give the same matches as the plain pattern
# \[\[([^\]]*(?:\][^\]]+)*)\]\] but never backtrack, so very long links cannot
# overflow the regex engine's stack.
LINK = r"\[\[([^\]]*+(?:\][^\]]++)*+)\]\]"

# One line of the rank export: '(' title ',' rank ')'.  The greedy title group
# makes the rank the text after the last comma.
RANK_LINE = r"(?s)\A\((.*),([^,]*)\)\z"

# A rank must read fully as a plain decimal number, optionally in E notation.
DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# One line of the index export: a non-empty word, a tab, then the '#'-joined
# titles.
INDEX_LINE = r"(?s)\A([^\t]+)\t(.*)\z"

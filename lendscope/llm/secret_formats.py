"""Templates for synthetic credentials in common public formats, and for negative examples.

In a template, <name:a-b> expands to a to b random characters from the named alphabet, <a|b> to one
of the alternatives, and <name> to one of the templates in ``_TEMPLATE_PARTS``. <word> is a word
from the document, <term> a common programming term, and <token> a whitespace-delimited token from
the document; <Word> and <WORD> change the case.
«...» delimits the secret, and ‹› are escaped angle brackets.
"""

import re
import string
from collections.abc import Sequence
from random import Random

_ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + string.digits * 2 + "!#$%^*@&?",
    "sign": "!#$%*@&?",
    "vowel": "aaeeeiioouy",
    "consonant": "bccddfghkllmmnnpprrrssstttvwxz",
}

# Words commonly used in source code identifiers.
_TERMS = """
action add append arg args argument array async attr base block body bool buffer bytes cache call
char check child class client close code column command config connect content context copy count
create current data debug decimal decode default dict dir element encoding end entry error event
exception false field file filter find first flags float format frame function get group handler
header help host http id index info init input int item iter join json key keys kwargs last len
level line list load local lock log map match max message method mode module name new next node none
null number object offset open option os output parent parse parser path pattern port prefix process
query queue range read record request response result return run self server set size socket source
split start state status str stream string sys target task text thread time timeout to true tuple
type unknown update url user utf8 value version warning width with wrapper write x xml zip
""".split()

_TEMPLATE_PARTS = {
    "piece": (
        "<term>",
        "<term>",
        "<term>",
        "<word>",
        "<syllable><syllable><consonant:0-2>",
    ),
    "syllable": ("<consonant:1-2><vowel:1-1>", "<vowel:1-1><consonant:1-1>"),
    "name": (
        *("<piece>", "<piece>", "<piece><piece>", "<|_><piece>_<piece>", "__<piece>__"),
        *(
            "<piece>_<piece>_<piece><digits:0-2>",
            "<piece><Piece>",
            "<|_><PIECE>_<PIECE>",
        ),
        *(
            "<|_><Piece><Piece>",
            "<PIECE><Piece><digits:0-2>",
            "<lower:1-3><digits:0-2>",
        ),
    ),
    "long": (
        *(
            "<|_|<piece>><Piece><Piece><Piece><|<Piece>><||<digits:1-2>>",
            "<name>.<Piece><name>",
        ),
        *(
            "<name>.<name>.<name>",
            "<PIECE>_<PIECE>_<PIECE><digits:1-3>",
            "<name>/<name>-<name>",
        ),
        *("<Piece><PIECE><Piece><Piece>", "<name>_<name><8|16|32|64|256>_<name>"),
    ),
    "code": (
        *(
            "<name>",
            "<name>.<name>",
            "self.<name>",
            "<long>",
            "<name>(<code><)|,|)|>",
            "<name>()",
        ),
        *(
            "<name>.<name>(<code><)|,>",
            "<name>[<code><]|:]|:-1]>",
            "<(|[|{|-|*><code>,",
        ),
        *("<digits:1-4><|.<digits:1-9>>", "<False|True|None><,|):|)>", "0x<hex:2-8>"),
        *("'<phrase>'", '<|f|r|b>"<phrase>"', "<name><+|-|*|/|, ><code>"),
    ),
    "phrase": (
        *(
            "<piece>",
            "<name>",
            "<Piece> <piece> <piece>",
            "<piece> <phrase>",
            "<piece>-<piece>",
        ),
        *(
            "%<s|r|d|(<piece>)s> <phrase>",
            "<phrase>< |: |=|>{<name><|!r>}",
            "<phrase>\\n",
        ),
        *("<piece> <piece> <piece>, <piece> <phrase>", "--<piece>", "<phrase>: %<s|r>"),
    ),
    "assign": ("=", "=", " = ", " = ", " = ", ": ", ": ", " == ", " += "),
    "credential": (
        "<pwd|pass|password|passwd|passphrase|pass_phrase|passcode|secret|secret_key|private_key"
        "|PWD|Password|Passphrase|PASSWORD|SECRET_KEY>",
    ),
    "assigned": ('<credential><=|=| = |: |: |="|: "| = \'>', '"<credential>":< |>"'),
    "uuid": ("<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",),
}

SECRET_FORMATS = (
    "«ghp_<alnum:36-36>»",
    "«glpat-<url64:20-20>»",
    "«xoxb-<digits:11-12>-<digits:12-13>-<alnum:24-24>»",
    "«sk_live_<alnum:24-40>»",
    "«sk-<alnum:32-48>»",
    "«AIza<url64:35-35>»",
    "«ASIA<upper:16-16>»",
    "«<lower:2-5>_<alnum:20-44>»",
    "«eyJ<url64:17-33>.eyJ<url64:30-90>.<url64:43-43>»",
    "«<base64:40-64>»",
    "Authorization: Bearer «<url64:20-60>»",
    "Authorization: Basic «<base64:18-38>==»",
    "<word>://<word>:«<alnum:10-30>»@<word>.example.com",
    "pwd=«<typed:10-20>»",
    'password: "«<typed:10-20>»"',
    "<word>_pass = '«<typed:10-20>»'",
    "<word>_key: «<alnum:16-40>»",
    'ACCESS_KEY="«<HEX:24-40>»"',
    "auth=«<hex:16-23>»",
    '"credential": "«<base64:22-43>=»"',
    *["<name><assign><||'|\">«<alnum:20-44>»"] * 2,
    "<assigned>«<piece>-<piece>-<lower:3-8>-<piece>»",
    "<assigned>«<lower:3-8><-|_|.|><lower:3-8><-|_|.|><word>»",
    "<assigned>«<digits:6-24>»",
    "<assigned>«<piece><lower:3-5><digits:1-4>»",
    "<assigned>«<Piece><sign:1-1><alnum:4-8><sign:0-1><digits:0-4>»",
    "<assigned>«<typed:6-12>»",
    "<credential><assign><'|\">«<piece> <piece> <piece> <piece><digits:0-2>»",
)

# Identifiers, addresses and other non-secrets that look random or technical.
_HARD_NEGATIVE_FORMATS = (
    "<|id: ><uuid>",
    "/<piece>/<piece><digits:1-2>/<piece>_<piece>.<lower:2-4>",
    "https://<piece>.example.org/<piece>/<digits:2-6>/<name><|.html|?<piece>=<name>>",
    "<word>_<word>_v<digits:1-2>_<word>",
    "<piece>-<digits:1-2>.<digits:1-2>.<digits:1-2>-rc<digits:1-1>.tar.gz",
    "version: <digits:1-2>.<digits:1-2>.<digits:1-2><-beta|.><digits:1-1>",
    "date: 20<digits:2-2>-0<digits:1-1>-1<digits:1-1>T1<digits:1-1>:<digits:2-2>",
    "IMG_20<digits:6-6>_<digits:6-6>.jpg",
    "<word>.<word><digits:1-4>@<word><digits:1-1>.example.com",
    "commit: <hex:8-12>",
    "order: <upper:2-3>-<digits:6-10>",
    "<lower:3-9><.|_|-><lower:3-9><digits:1-4>@<lower:3-8><digits:0-1>.example.<com|org|net>",
    "<note|status|license|Identifier|title><: |=><<Piece>|<PIECE>>-<digits:1-1><.0|-<Piece>>",
    "<count|size|total|phone|id|time|<name>><assign><digits:6-13>",
)
_CODE_FORMATS = (
    *["<name><assign><code>"] * 6,
    *["\n<    |        ><|self.|if ><name> = <code>\n    "] * 6,
    *["< |(|\n    |class |raise |import |'|`><long>< |(|:|'|,>"] * 5,
    "<name>(<name>=<code>, <name>=<code>)",
    "'<name>': <code>,",
    "<credential> = <name>.<name>(<|<code>>)",
)
_MARKUP_FORMATS = (
    '‹<div|a|img|span> <class|id|href|src|alt>="<phrase>"›<Word>‹/<div|a|span>›',
    "<piece>-<piece>: <#<hex:6-6>|<digits:2-4>.5px|<piece>-<piece>>;",
    ":<piece>:`<long>`",
)
_PROSE_FORMATS = (
    "<Word>: <token>",
    "<word><assign><word><token>",
    '<word>: "<token> <token> <token>"',
)

NON_SECRET_FORMATS = (
    *_HARD_NEGATIVE_FORMATS,
    *_CODE_FORMATS,
    *_CODE_FORMATS,
    *_MARKUP_FORMATS,
    *_PROSE_FORMATS,
)

_PLACEHOLDER_PATTERN = re.compile(r"<([^<>]*)>")
_UNESCAPE_TABLE = str.maketrans("‹›", "<>")
_ESCAPE_TABLE = str.maketrans("<>", "‹›", "«»|")


def render_template(
    template: str, words: Sequence[str], tokens: Sequence[str], rng: Random
) -> tuple[str, str, str]:
    """Render a template and return its prefix, its secret (empty if none) and its suffix."""
    vocabularies = {"word": words, "token": tokens, "term": _TERMS}

    def render_placeholder(match: re.Match) -> str:
        name, _, length_range = match[1].partition(":")
        if "|" in match[1]:
            return rng.choice(match[1].split("|"))
        if length_range:
            length = rng.randint(*map(int, length_range.split("-")))
            return "".join(rng.choices(_ALPHABETS[name], k=length))
        if name.lower() in _TEMPLATE_PARTS:
            text = expand(rng.choice(_TEMPLATE_PARTS[name.lower()]))
        else:
            text = rng.choice(vocabularies[name.lower()]).translate(_ESCAPE_TABLE)
        return (
            text.upper()
            if name.isupper()
            else text.capitalize() if name.istitle() else text
        )

    def expand(text: str) -> str:
        while "<" in text:
            text = _PLACEHOLDER_PATTERN.sub(render_placeholder, text)
        return text

    prefix, secret, suffix, *_ = (
        *re.split("[«»]", expand(template).translate(_UNESCAPE_TABLE)),
        "",
        "",
    )
    has_unclosed_quote = secret and not suffix and prefix.endswith(('"', "'"))
    return prefix, secret, prefix[-1] if has_unclosed_quote else suffix

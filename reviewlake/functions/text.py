"""Text expressions: cleaning, tokenizing, word counts and the fixed word lists.

Java regular expressions differ from Python's in what ``\\s``, ``\\w`` and ``.``
match, so every class is spelled out: white space is exactly the set Python's
``str.isspace`` accepts, and tag matching stops only at a line feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() and str.isspace() see it, as the body
# of a Java character class.
WHITESPACE = r"\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
NON_SPACE = f"[^{WHITESPACE}]"
SPACE_RUN = f"[{WHITESPACE}]+"

# The same white space as literal characters, without the line feed: cleaning
# maps them all to ' ' first (a character-for-character translate), so the regex
# steps only meet ' ' and '\n' and use small, fast classes.
_WS_CODES = [*range(0x09, 0x0E), *range(0x1C, 0x20), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
OTHER_WHITESPACE = "".join(chr(c) for c in _WS_CODES if c not in (0x0A, 0x20))
ALL_WHITESPACE = "".join(chr(c) for c in _WS_CODES if c != 0x20)

# Text cleaning, step by step (applied in this order after lower-casing and
# mapping white space other than the line feed to ' ').
LINK_PATTERN = r"(?:http|www)[^ \n]+"
# Both read each character once, however long a word or an unclosed tag is: an
# address starts with its token, and an unclosed '<' is put back as it was.
EMAIL_PATTERN = r"(?<![^ \n])[^ \n][^ \n@]*+@[^ \n]+"
TAG_PATTERN = r"<[^\n>]*+>|(<[^\n>]*+)"
SYMBOL_PATTERN = r"[^a-zA-Z0-9 \n.!?,'\-]"

# Word tokens of the text model: maximal runs of two or more Unicode letters,
# digits or underscores.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Positive words counted as lexicon hits on cleaned tokens (43 words).
POSITIVE_WORDS = """
affordable amazing awesome beautiful best brilliant comfortable convenient delightful durable easy
effective efficient enjoyable excellent exceptional fabulous fantastic fast good great happy helpful
impressive incredible love nice outstanding perfect pleasant powerful quality quick recommend
reliable remarkable satisfied simple spectacular sturdy superb useful wonderful
""".split()

# Negative words counted as lexicon hits on cleaned tokens (38 words).
NEGATIVE_WORDS = """
annoying avoid awful bad broken cheap complaint complicated confusing defective difficult
disappointing disgusting expensive failed flimsy fragile frustrating garbage hard hate horrible junk
never overpriced pathetic poor refund returned slow terrible unacceptable uncomfortable unreliable
useless waste weak worst
""".split()

# Stop words dropped before keyword counting (83 words).
KEYWORD_STOP_WORDS = """
a all an and are as at be been both but by can could did do does don each every few for from had has
have he her his how i in is it its just may might more most my no nor not now of on only or other
our own same she should so some such than that the their these they this those to too very was we
were what when where which who why will with would you your
""".split()

# English stop words removed from the text model's vocabulary (318 words, the
# common scikit-learn list).
ENGLISH_STOP_WORDS = """
a about above across after afterwards again against all almost alone along already also although
always am among amongst amoungst amount an and another any anyhow anyone anything anyway anywhere
are around as at back be became because become becomes becoming been before beforehand behind
being below beside besides between beyond bill both bottom but by call can cannot cant co con could
couldnt cry de describe detail do done down due during each eg eight either eleven else elsewhere
empty enough etc even ever every everyone everything everywhere except few fifteen fifty fill find
fire first five for former formerly forty found four from front full further get give go had has
hasnt have he hence her here hereafter hereby herein hereupon hers herself him himself his how
however hundred i ie if in inc indeed interest into is it its itself keep last latter latterly
least less ltd made many may me meanwhile might mill mine more moreover most mostly move much must
my myself name namely neither never nevertheless next nine no nobody none noone nor not nothing now
nowhere of off often on once one only onto or other others otherwise our ours ourselves out over
own part per perhaps please put rather re same see seem seemed seeming seems serious several she
should show side since sincere six sixty so some somehow someone something sometime sometimes
somewhere still such system take ten than that the their them themselves then thence there
thereafter thereby therefore therein thereupon these they thick thin third this those though three
through throughout thru thus to together too top toward towards twelve twenty two un under until up
upon us very via was we well were what whatever when whence whenever where whereafter whereas
whereby wherein whereupon wherever whether which while whither who whoever whole whom whose why
will with within without would yet you your yours yourself yourselves
""".split()


def clean_text(col: Column) -> Column:
    """Normalize review text: null gives ''; lower-case; delete links, e-mail
    addresses, markup and symbols; collapse white space and trim.

    Deletions insert nothing, so ``a<br>b`` becomes ``ab``; punctuation
    ``. ! ? , ' -`` stays on its word.
    """
    t = F.translate(F.lower(F.coalesce(col, F.lit(""))), OTHER_WHITESPACE, " " * len(OTHER_WHITESPACE))
    t = F.regexp_replace(t, LINK_PATTERN, "")
    t = F.regexp_replace(t, EMAIL_PATTERN, "")
    t = F.regexp_replace(t, TAG_PATTERN, "$1")
    t = F.regexp_replace(t, SYMBOL_PATTERN, "")
    t = F.regexp_replace(t, r"[ \n]+", " ")
    return F.trim(t)


def space_tokens(cleaned: Column) -> Column:
    """Tokens of cleaned text: split on single spaces; '' gives no tokens.

    Cleaned text has no leading, trailing or double spaces, so the only empty
    piece a split can yield is the one of the empty text; dropping empties keeps
    the expression to a single reference of the (costly) cleaned text."""
    return F.filter(F.split(cleaned, " "), lambda x: x != "")


def word_count(col: Column) -> Column:
    """Number of maximal runs of non-white-space characters (0 for null)."""
    spaced = F.translate(F.coalesce(col, F.lit("")), ALL_WHITESPACE, " " * len(ALL_WHITESPACE))
    return F.regexp_count(spaced, F.lit("[^ ]+"))


def is_blank(col: Column) -> Column:
    """True when the text is null, empty or white space only."""
    return ~F.coalesce(col, F.lit("")).rlike(NON_SPACE)  # reads up to the first other character


def word_tokens(col: Column) -> Column:
    """Lower-cased word tokens (2+ letters, digits or underscores) of raw text."""
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(WORD_TOKEN_PATTERN), 0)

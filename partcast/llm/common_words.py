"""Lowercase stop words for English, German, French and Spanish."""

# Articles, demonstratives and forms of "to be" and "to have", which indicate natural prose.
ANCHOR_WORDS = frozenset("""
    a an the this that is are was were be has have had
    der die das den dem des ein eine einen ist sind war hat
    le la les un une du ce est sont
    el los las una del es son está
    """.split())

# Prepositions, conjunctions and pronouns.
_LINKING_WORDS = frozenset("""
    of to in on at by for from with as and or but not it he she they we you i
    von zu mit auf für im aus bei und oder aber nicht sich er sie wir ich
    de à au en dans par pour sur avec et ou mais ne pas que qui il elle nous je
    al con por para y o pero no se su lo como
    """.split())

COMMON_WORDS = ANCHOR_WORDS | _LINKING_WORDS

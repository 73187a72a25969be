"""Default settings shared by the operators, jobs and CLI."""

COLLABORATIVE = "collaborative"
CONTENT = "content"
HYBRID = "hybrid"
MODEL_TYPES = (COLLABORATIVE, CONTENT, HYBRID)

TOP_K = 10
RANK = 20
CONTENT_WEIGHT = 0.8

# Minimum row count for a playlist to be included in recommendation and evaluation, respectively.
MIN_TRACKS_TO_RECOMMEND = 10
MIN_TRACKS_TO_EVALUATE = 50

SEED = 42
TEST_RATIO = 0.1
TUNING_TEST_RATIO = 0.2
FOLDS = 2

# Scores equal to this many decimal places are ties, so summation order does not affect ranking.
TIE_DECIMALS = 9

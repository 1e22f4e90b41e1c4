"""Default routing vocabulary, topic names and stage ids.

These are the literal tags the demo producer writes into keys and values and
the stage router recognises. Every operator takes them as parameters; these
values are only the defaults.
"""

from __future__ import annotations

# Key prefix that marks a record for removal by the filter stage.
FILTER_PREFIX = "TO_FILTER_"

# Value prefixes of the two branches, tried in this order; each ends in a
# colon and one U+0020 space.
BRANCH_1_PREFIX = "BRANCH_1: "
BRANCH_2_PREFIX = "BRANCH_2: "

# Ordered (route name, value prefix) pairs: the first prefix that starts a
# value names its route.
DEFAULT_ROUTES: tuple[tuple[str, str], ...] = (
    ("branch1", BRANCH_1_PREFIX),
    ("branch2", BRANCH_2_PREFIX),
)

# Every third record gets a tag in the demo producer's labelling rules.
TAG_PERIOD = 3

# Topic names of the deployed router.
INPUT_TOPIC = "quotes-input"
FILTERED_TOPIC = "quotes-filtered"
BRANCH_TOPICS = {"branch1": "quotes-branch1", "branch2": "quotes-branch2"}
SIDE_TOPIC = "quotes-side"

# Application id; each stage appends its own suffix to form a stable stage id,
# which is also the consumer group that commits the stage's read positions.
APPLICATION_ID = "quote-router"
FILTER_STAGE_SUFFIX = "_filter"
BRANCH_STAGE_SUFFIX = "_branching"


def filter_stage_id(app_id: str = APPLICATION_ID) -> str:
    return app_id + FILTER_STAGE_SUFFIX


def branch_stage_id(app_id: str = APPLICATION_ID) -> str:
    return app_id + BRANCH_STAGE_SUFFIX



# How a stage treats a null in the field it tests: leave the record out, or
# fail the job as a string deserializer would.
ON_NULL_MODES = ("drop", "error")

"""Item-based collaborative filtering on Spark."""

from corate.plans.recommender import Recommender, recommend
from corate.plans.staged_run import StagedRun
from corate.plans.text_stages import StageFolders, run_text_stages
from corate.session import build_session
from corate.sources.store import TableStore

__all__ = [
    "Recommender",
    "StageFolders",
    "StagedRun",
    "TableStore",
    "build_session",
    "recommend",
    "run_text_stages",
]

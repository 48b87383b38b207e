"""Build the feature table. Training and scoring share one definition, so they cannot diverge.

All constituency-level features come from a single shuffle of the two elections; party-level
features are joined afterwards from the small per-party table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tallycast.config import FeatureOptions, Periods
from tallycast.core.session import side_by_side
from tallycast.core.workspace import materialize
from tallycast.functions.measures import (
    zero_if_null,
    percent_change,
    signed_margin,
    vote_share,
    is_declared_winner,
)
from tallycast.functions.ordering import RANKING_ORDER
from tallycast.operators.history import (
    history_columns,
    in_year,
    is_requested,
    pair_periods,
    swing_columns,
    requested_keys,
    win_count,
)
from tallycast.operators.parties import (
    GROUP_FLAGS,
    STRENGTH_COLUMNS,
    is_major_party,
    party_profiles,
    strength_aggregates,
)
from tallycast.operators.results import complete_rows, in_years
from tallycast.operators.standings import at_rank
from tallycast.schemas import CANDIDACY_KEY, CONSTITUENCY_KEY
from tallycast.skew import Groups, by_group, lookup

# Feature columns in model input order.
FEATURE_COLUMNS = (
    "votes_prev",
    "total_votes_prev",
    "vote_share_prev",
    "was_winner_prev",
    "contested_prev",
    "votes_cur",
    "total_votes_cur",
    "vote_share_cur",
    "was_winner_cur",
    "contested_cur",
    "vote_change_abs",
    "vote_change_pct",
    "vote_share_change",
    "consecutive_wins",
    "num_parties_cur",
    "winner_vote_share_cur",
    "turnout_change",
    "party_seats_won_cur",
    "party_contested_constituencies_cur",
    "party_avg_vote_share_cur",
    "rank_cur",
    "margin_votes",
    "is_major_party",
    "is_national_party",
    "is_regional_party",
)

# Sentinel rank for a candidacy whose constituency held no contest in the current election.
_UNRANKED = 99


def build_features(
    results: DataFrame,
    party_groups: DataFrame,
    periods: Periods = Periods(),
    options: FeatureOptions = FeatureOptions(),
) -> DataFrame:
    """Build features for every current candidacy, labelled with its contest's declared winner."""
    candidacies, profiles = side_by_side(
        results.sparkSession,
        lambda: _candidacies(results, periods, options).filter(col("cur").isNotNull()),
        lambda: materialize(party_profiles(results, party_groups, periods.cur)),
    )
    features = _derive_features(candidacies, profiles, options)
    return features.select(*CANDIDACY_KEY, *FEATURE_COLUMNS, "cur.winning_party")


def build_scoring_features(
    keys: DataFrame,
    results: DataFrame,
    profiles: DataFrame,
    periods: Periods = Periods(),
    options: FeatureOptions = FeatureOptions(),
) -> DataFrame:
    """Build features for every distinct candidacy in ``keys``.

    Unseen parties and constituencies are included. A party that did not stand in the current
    contest is ranked one below last place. With a bucketed archive, only the keys are shuffled.

    Args:
        results: must include all rows for the constituencies in ``keys``.
        profiles: ``party_profiles`` of the whole current election.
    """
    candidacies = _candidacies(results, periods, options, requested_keys(keys)).filter(
        "wanted"
    )
    return _derive_features(candidacies, profiles, options).select(
        *CANDIDACY_KEY, *FEATURE_COLUMNS
    )


def _candidacies(
    results: DataFrame,
    periods: Periods,
    options: FeatureOptions,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return each candidacy's results for both periods, best rank and constituency aggregates."""
    cur = periods.cur
    constituency_aggs: dict[str, Column] = {
        "total_prev": F.max(in_year(periods.prev, "total_votes")),
        "total_cur": F.max(in_year(cur, "total_votes")),
        "winner_share": F.max(in_year(cur, when(is_declared_winner(), vote_share()))),
        "first": F.max(in_year(cur, "votes")),
        "second": at_rank(2, in_year(cur, "votes")),
    }
    candidacy_aggs = {
        "wanted": is_requested(),
        "best_rank": F.min(in_year(cur, "contest_rank")),
        "rows_cur": count_if(col("year") == cur),
    }
    if options.strength_scope == "contest":
        candidacy_aggs |= strength_aggregates(cur, STRENGTH_COLUMNS)

    def aggregate_candidacies(df: DataFrame, groups: Groups) -> DataFrame:
        # Current-year rows sort first, so their row number within the constituency is their rank.
        ranked = groups.number(
            df, CONSTITUENCY_KEY, ("-year", *RANKING_ORDER), "contest_rank"
        )
        partial_aggs = {
            f"own_{name}": aggregate for name, aggregate in constituency_aggs.items()
        }
        return groups.attach(
            pair_periods(ranked, periods, **candidacy_aggs, **partial_aggs),
            CONSTITUENCY_KEY,
            num_parties_cur=F.sum("rows_cur"),
            **{name: F.max(f"own_{name}") for name in constituency_aggs},
        )

    period_df = in_years(results, periods.prev, cur)
    return by_group(
        complete_rows(period_df),
        CONSTITUENCY_KEY,
        aggregate_candidacies,
        sized_by=period_df,
        added=wanted,
    )


def _derive_features(
    candidacies: DataFrame, profiles: DataFrame, options: FeatureOptions
) -> DataFrame:
    if options.strength_scope == "contest":
        profiles = profiles.drop(*STRENGTH_COLUMNS)
    votes = col("votes_cur")
    n_parties = col("num_parties_cur")
    turnout_change = percent_change(
        col("total_prev"), col("total_cur"), without_base=0.0
    )
    margin = signed_margin(
        votes,
        col("was_winner_cur") == 1,
        col("first"),
        col("second"),
        unopposed=votes if options.unopposed_margin == "votes" else lit(0),
    )
    derived = swing_columns() | {
        "consecutive_wins": win_count(),
        "winner_vote_share_cur": zero_if_null("winner_share"),
        "turnout_change": zero_if_null(turnout_change),
        "rank_cur": coalesce(
            "best_rank", when(n_parties > 0, n_parties + 1), lit(_UNRANKED)
        ),
        "margin_votes": zero_if_null(margin),
        "is_major_party": is_major_party(options),
    }
    unknown_party_defaults = {
        name: zero_if_null(name) for name in (*STRENGTH_COLUMNS, *GROUP_FLAGS)
    }
    return (
        lookup(candidacies, profiles, ["party"])
        .withColumns(history_columns() | unknown_party_defaults)
        .withColumns(derived)
    )

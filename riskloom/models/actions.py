"""Credit limit offers and human-readable decision explanations derived from model scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions import numbers, sql
from riskloom.models import explain
from riskloom.models.release import Release, decision_expr, prepare_model_inputs
from riskloom.operators.frames import with_columns, require_columns, summarize
from riskloom.operators.metrics import THRESHOLD
from riskloom.schemas import CLIENT_ID
from riskloom.wording import APPROVE

CREDIT_MULTIPLIERS = (1.25, 1.5, 2.0)
MAX_ANNUITY_SHARE = 0.35


def _is_positive(amount: str) -> str:
    return f"{numbers.finite_or_null(amount)} > 0"


def compute_limit_offers(
    applications: DataFrame,
    release: Release,
    threshold: float = THRESHOLD,
    multipliers: Sequence[float] = CREDIT_MULTIPLIERS,
    max_annuity_share: float = MAX_ANNUITY_SHARE,
) -> DataFrame:
    """Compute a pre-approved credit limit for each client whose latest submission the model approves.

    The submission must have a client id and a positive income, credit amount and instalment. The limit
    starts at the requested credit, reduced if necessary to keep the instalment within
    ``max_annuity_share`` of income. It then increases through ``multipliers`` while the instalment
    remains affordable. The model must also approve the application at each of these amounts.
    """
    amount_cols = ("amt_credit", "amt_annuity", "amt_income_total")
    require_columns(applications, "submission_id", CLIENT_ID, *amount_cols)
    latest_first = ", ".join(
        f"{name} DESC"
        for name in ("received_at", "submission_id")
        if name in applications.columns
    )
    ranked_df = with_columns(
        applications,
        age=f"row_number() OVER (PARTITION BY {CLIENT_ID} ORDER BY {latest_first})",
    )
    eligible_df = ranked_df.filter(
        " AND ".join(
            [f"{CLIENT_ID} IS NOT NULL AND age = 1", *map(_is_positive, amount_cols)]
        )
    )

    max_multiplier = f"{sql.double(max_annuity_share)} * amt_income_total / amt_annuity"
    affordable_multipliers = f"filter({sql.array(map(sql.double, multipliers), 'double')}, multiple -> multiple <= {max_multiplier})"
    explode_expr = f"explode(array_union(array(least({max_multiplier}, 1), 1D), {affordable_multipliers})) AS multiple"
    candidates_df = with_columns(
        eligible_df,
        requested="amt_credit",
        instalment="amt_annuity",
        most=max_multiplier,
    ).selectExpr("*", explode_expr)
    scaled_df = with_columns(
        candidates_df,
        amt_credit="amt_credit * multiple",
        amt_annuity="amt_annuity * multiple",
    )
    group_cols = ["submission_id", CLIENT_ID, "requested", "instalment", "most"]
    grouped_df = summarize(
        release.score(
            scaled_df.filter(_is_positive("amt_credit")), [*group_cols, "multiple"]
        ),
        group_cols,
        probability="max(IF(multiple = 1, probability, NULL))",
        rungs="collect_list(struct(multiple, probability))",
        stop=f"min(IF(probability < {sql.double(threshold)}, double('Infinity'), multiple))",
    )
    best_offer_expr = "array_max(filter(rungs, rung -> rung.multiple < stop AND rung.multiple <= most))"
    return (
        with_columns(grouped_df, top=best_offer_expr)
        .filter("stop > 1 AND top IS NOT NULL")
        .selectExpr(
            "submission_id",
            CLIENT_ID,
            "probability",
            "requested AS requested_credit",
            "requested * top.multiple AS offered_limit",
            "instalment * top.multiple AS instalment_at_limit",
            "top.probability AS probability_at_limit",
            "CASE WHEN top.multiple < 1 THEN 'reduced' WHEN top.multiple > 1 THEN 'raised' ELSE 'requested' END AS basis",
        )
    )


def explain_decisions(
    applications: DataFrame,
    release: Release,
    keep_cols: Sequence[str],
    threshold: float = THRESHOLD,
    top_k: int = 5,
) -> DataFrame:
    """Return each decision with its ``top_k`` factors, as a list for auditing and as client-facing text.

    Factors the applicant did not provide are flagged, since the model scored an imputed value.
    """
    inputs_df = prepare_model_inputs(
        applications, release.preprocessing, keep_cols, mark_fills=True
    )
    contributions_df = explain.with_contributions(inputs_df, release)
    decisions_df = with_columns(
        explain.with_factors(contributions_df, release, top_k),
        decision=decision_expr(threshold=sql.double(threshold)),
    )
    is_imputed = f"element_at(was_filled, int(array_position({sql.string_array(release.preprocessing.names)}, one.feature)))"

    def build_sentence_expr(prefix: str, comparison_op: str) -> str:
        matching_factors = f"filter(factors, one -> one.contribution {comparison_op} 0)"
        factor_names = f"array_join(transform({matching_factors}, one -> one.factor || IF({is_imputed}, ' [not stated]', '')), '; ')"
        return f"'{prefix}: ' || nullif({factor_names}, '') || '.'"

    decision_sentence = f"""format_string(
        IF(decision = '{APPROVE}',
            'Approved: the risk score of %.3f is below the limit of %.3f.',
            'Sent to review: the risk score of %.3f is at or above the limit of %.3f.'),
        floor(probability * 1000) / 1000, {sql.double(threshold)})"""
    sentences = (
        decision_sentence,
        build_sentence_expr("Raised the risk", ">"),
        build_sentence_expr("Lowered the risk", "<"),
    )
    return decisions_df.selectExpr(
        *keep_cols,
        f"{sql.text(release.release_dt)} AS release_dt",
        "probability",
        "decision",
        "method",
        "array_join(filter(factors, one -> one.contribution != 0).feature, ',') AS main_features",
        f"concat_ws(' ', {', '.join(sentences)}) AS justification",
    )

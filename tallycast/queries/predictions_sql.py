"""DuckDB SQL equivalents of the queries in ``queries.predictions``."""

_LABELLED_PREDICTIONS_CTE = """
declared AS (SELECT DISTINCT * FROM logged_predictions WHERE winning_party IS NOT NULL)"""

CLASS_SCORES = f"""
WITH {_LABELLED_PREDICTIONS_CTE}, mentions AS (
    SELECT *, unnest(list_distinct([winning_party, predicted_winner])) AS class_name FROM declared)
SELECT model_name, class_name,
       count(*) FILTER (winning_party = class_name) AS support,
       count(*) FILTER (predicted_winner = class_name) AS n_predicted,
       count(*) FILTER (winning_party = predicted_winner) AS n_hits,
       coalesce(n_hits / nullif(n_predicted, 0), 0) AS precision_score,
       coalesce(n_hits / nullif(support, 0), 0) AS recall_score
FROM mentions GROUP BY model_name, class_name"""

_CLASS_METRICS_CTE = f"""
classes AS (
    SELECT *, 2 * n_hits / (support + n_predicted) AS f1_score,
           row_number() OVER (PARTITION BY model_name ORDER BY support DESC, class_name)
               AS class_rank
    FROM ({CLASS_SCORES}))"""

_CONFUSION_MATRIX_SQL = f"""
WITH {_LABELLED_PREDICTIONS_CTE}, {_CLASS_METRICS_CTE}
SELECT a.model_name, a.class_name AS actual_party, p.class_name AS predicted_party,
       a.class_rank AS actual_rank, p.class_rank AS predicted_rank, a.support AS actual_support,
       count(d.party) AS n_rows
FROM classes a JOIN classes p ON p.model_name = a.model_name
LEFT JOIN declared d ON d.model_name = a.model_name AND d.winning_party = a.class_name
                    AND d.predicted_winner = p.class_name
GROUP BY ALL"""

ROW_ACCURACY = f"""
WITH {_LABELLED_PREDICTIONS_CTE}, scopes AS (
    SELECT * REPLACE ('all' AS data_split) FROM declared
    UNION ALL
    SELECT * FROM declared WHERE data_split IN ('train', 'test'))
SELECT model_name, data_split, count(*) AS n_rows,
       count(*) FILTER (predicted_winner = winning_party) AS n_correct,
       n_rows - n_correct AS n_wrong, n_correct / n_rows AS accuracy
FROM scopes GROUP BY model_name, data_split"""

CONFUSION_MATRIX = f"SELECT model_name, actual_party, predicted_party, n_rows FROM ({_CONFUSION_MATRIX_SQL})"

TOP_CONFUSION_MATRIX = f"SELECT * FROM ({_CONFUSION_MATRIX_SQL}) WHERE actual_rank <= 10 AND predicted_rank <= 10"

LARGEST_CLASSES = f"""
WITH {_CLASS_METRICS_CTE}
SELECT model_name, class_name, support, n_predicted, n_hits, class_rank
FROM classes WHERE class_rank <= 10"""

CLASS_REPORT = f"""
WITH {_CLASS_METRICS_CTE}
SELECT model_name, class_name, class_rank, precision_score, recall_score, f1_score, support
FROM classes WHERE class_rank <= 10"""

CLASS_AVERAGES = f"""
WITH {_CLASS_METRICS_CTE}, kept AS (FROM classes WHERE class_rank <= 10)
SELECT model_name, 'macro' AS average_kind, avg(precision_score) AS precision_score,
       avg(recall_score) AS recall_score, avg(f1_score) AS f1_score,
       sum(support)::BIGINT AS support
FROM kept GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', weighted_avg(precision_score, support),
       weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM kept GROUP BY model_name
UNION ALL
SELECT model_name, 'micro', coalesce(sum(n_hits) / nullif(sum(n_predicted), 0), 0),
       sum(n_hits) / sum(support), 2 * sum(n_hits) / sum(support + n_predicted),
       sum(support)::BIGINT
FROM kept GROUP BY model_name"""

_SELECTED_PREDICTIONS_CTE = f"""
{_LABELLED_PREDICTIONS_CTE}, picked AS (
    SELECT *, (predicted_winner = winning_party)::INT AS correct
    FROM (SELECT *, unnest(['first', 'confident']) AS pick FROM declared)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, constituency, pick
        ORDER BY if(pick = 'confident', prediction_confidence, 0) DESC, party) = 1)"""

CONTEST_OUTCOMES = f"""
WITH {_SELECTED_PREDICTIONS_CTE}
SELECT model_name, constituency, pick, party, predicted_winner, winning_party AS actual_winner,
       correct
FROM picked"""

CONTEST_ACCURACY = f"""
WITH {_SELECTED_PREDICTIONS_CTE}
SELECT model_name, pick, count(*) AS n_contests, sum(correct)::BIGINT AS n_correct,
       n_contests - n_correct AS n_wrong, avg(correct) AS accuracy
FROM picked GROUP BY model_name, pick"""

OUTCOME_SAMPLES = f"""
WITH {_SELECTED_PREDICTIONS_CTE}
SELECT model_name, correct,
       row_number() OVER (PARTITION BY model_name, correct ORDER BY constituency) AS sample_no,
       constituency, winning_party AS actual_winner, predicted_winner
FROM picked WHERE pick = 'first' QUALIFY sample_no <= 10"""

CALIBRATION_BANDS = f"""
WITH {_SELECTED_PREDICTIONS_CTE}
SELECT model_name, least(floor(prediction_confidence * 10), 9)::INT AS band,
       count(*) AS n_contests, avg(prediction_confidence) AS mean_confidence,
       avg(correct) AS accuracy
FROM picked WHERE pick = 'confident' GROUP BY 1, 2"""

PREDICTED_WINNERS = """
SELECT model_name, constituency, predicted_winner AS predicted_winning_party,
       prediction_confidence AS confidence, coalesce(lead(party) OVER w, 'None') AS runner_up_party,
       count(*) OVER (PARTITION BY model_name, constituency) AS num_parties_contested
FROM (SELECT DISTINCT * FROM logged_predictions)
WINDOW w AS (PARTITION BY model_name, constituency ORDER BY prediction_confidence DESC, party)
QUALIFY row_number() OVER w = 1"""

SEAT_DISTRIBUTION = f"""
SELECT model_name, predicted_winning_party, count(*) AS seats,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS seat_pct
FROM ({PREDICTED_WINNERS}) GROUP BY 1, 2"""

CONFIDENCE_SUMMARY = f"""
SELECT model_name, count(*) AS n_contests, avg(confidence) AS mean_confidence,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence
FROM ({PREDICTED_WINNERS}) GROUP BY model_name"""

CONFIDENCE_EXTREMES = f"""
SELECT model_name, list_name,
       row_number() OVER (
           PARTITION BY model_name, list_name
           ORDER BY if(list_name = 'most', -confidence, confidence), constituency) AS list_rank,
       constituency, predicted_winning_party, confidence
FROM (SELECT *, unnest(['most', 'least']) AS list_name FROM ({PREDICTED_WINNERS}))
QUALIFY list_rank <= 10"""

CONSENSUS_PREDICTIONS = f"""
SELECT constituency, predicted_winning_party AS consensus_party, max(confidence) AS top_confidence,
       count(*) AS n_agreeing, (sum(count(*)) OVER (PARTITION BY constituency))::BIGINT AS n_models
FROM ({PREDICTED_WINNERS}) GROUP BY 1, 2
QUALIFY row_number() OVER (
    PARTITION BY constituency ORDER BY n_agreeing DESC, top_confidence DESC, consensus_party) = 1"""

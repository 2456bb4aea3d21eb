WITH cells AS (
    SELECT status, ts < '2023-01-01' AS trains, strftime(ts, '%H %u %m') AS cell FROM first_statuses
), fractions AS (
    SELECT cell, status, count(*) / sum(count(*)) OVER (PARTITION BY status) AS fraction
    FROM cells
    WHERE trains
    GROUP BY cell, status
), guesses AS (
    SELECT cell, first(status ORDER BY fraction DESC, status) AS guess FROM fractions GROUP BY cell
), tested AS (
    SELECT status, coalesce(guess, 0) AS guess
    FROM cells LEFT JOIN guesses USING (cell)
    WHERE NOT trains
), counted AS (
    SELECT code::VARCHAR AS label, count(*) FILTER (status = code) AS support,
           count(*) FILTER (guess = code) AS n_predicted,
           count(*) FILTER (status = guess) AS n_correct
    FROM (SELECT *, unnest(list_distinct([status, guess])) AS code FROM tested)
    GROUP BY code
), scored AS (
    SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS p,
           coalesce(n_correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counted
)
SELECT label, support, n_predicted, n_correct, p AS precision, r AS recall, f AS f1 FROM scored
UNION ALL
SELECT unnest(['macro avg', 'weighted avg', 'accuracy']),
       sum(support)::BIGINT, sum(n_predicted)::BIGINT, sum(n_correct)::BIGINT,
       unnest([avg(p), sum(p * support) / sum(support), sum(n_correct) / sum(support)]),
       unnest([avg(r), sum(r * support) / sum(support), sum(n_correct) / sum(support)]),
       unnest([avg(f), sum(f * support) / sum(support), sum(n_correct) / sum(support)])
FROM scored
HAVING count(*) > 0

SELECT
    count(*) AS applicants,
    count(*) FILTER (target = 1) AS positives,
    count(*) FILTER (target = 0) AS negatives,
    positives / nullif(applicants, 0) AS default_rate,
    negatives / nullif(positives, 0) AS positive_weight
FROM application_train

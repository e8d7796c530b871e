WITH $today, $models,
findings(model, found) AS ($staging_findings)
$graded_checks

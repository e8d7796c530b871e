WITH $today, $models,
findings(model, found) AS ($cycles_findings)
$graded_checks

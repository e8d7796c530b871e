WITH $today, $models,
findings(model, found) AS ($marts_findings)
$graded_checks

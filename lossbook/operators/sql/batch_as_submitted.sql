SELECT *, submitted_ts AS clock FROM report_requests

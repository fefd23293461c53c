-- uses: batch_as_submitted as batch, request_periods
SELECT * FROM request_periods

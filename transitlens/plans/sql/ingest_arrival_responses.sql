-- needs: responses_base
SELECT * FROM poll_records

SELECT DISTINCT * FROM arrival_polls

SELECT * FROM latest_review

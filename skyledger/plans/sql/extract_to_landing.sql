SELECT * FROM ${landed_responses}

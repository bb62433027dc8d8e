SELECT title, company, city, state, date, link, text FROM ${posting_facts}

SELECT page_id, pos, detail_page_id, outcome FROM ${decided_cards}

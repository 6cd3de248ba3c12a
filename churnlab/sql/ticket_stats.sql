SELECT customer_id, ticket_volume, resolution_time_avg FROM ticket_stats -- uses chain

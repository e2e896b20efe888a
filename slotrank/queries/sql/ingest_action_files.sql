SELECT * FROM delivered_actions

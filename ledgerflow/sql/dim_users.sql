SELECT USER_ID FROM users_dim

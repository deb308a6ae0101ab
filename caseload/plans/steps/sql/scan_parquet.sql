FROM notifications
